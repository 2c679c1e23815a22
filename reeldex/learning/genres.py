"""Predict a film's genre from its title and description.

The model is one-vs-rest naive Bayes, stored as a table. A word contributes to a genre's log odds
only if a likelihood-ratio test finds it over-represented in that genre (Dunning, 1993). This keeps
the model sparse and stops the many neutral words in a long description from adding noise.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    size,
    when,
    zeroifnull,
)

from reeldex.learning.holdout import distinct_words, is_held_out
from reeldex.operators.ranking import top_n_per_group
from reeldex.workspace import (
    materialize_with_metrics,
    materialize_for_join,
    materialize_with_keys,
    repartition_small_input,
)

log = logging.getLogger(__name__)

# Chi-squared critical value for p = 0.001 with one degree of freedom.
_SIGNIFICANCE_THRESHOLD = 10.83
# Pseudo-count of documents used to smooth a word's genre probabilities toward the priors.
_SMOOTHING = 5
# Zero-weight sentinel token added to every document so the most frequent genre is always a candidate.
_NO_WORD_TOKEN = ""


def suggest_genres(documents: DataFrame) -> tuple[DataFrame, dict[str, float | None]]:
    """Predict a ``genre`` with a ``confidence`` for unlabeled and held-out documents.

    Also returns the holdout ``accuracy`` and the ``baseline`` of always predicting the most frequent genre.
    """
    is_labeled = size("genres") > 0
    examples, counts = materialize_with_metrics(
        repartition_small_input(documents, "id").select(
            "id",
            "genres",
            distinct_words().alias("words"),
            (is_labeled & ~is_held_out()).alias("training"),
            (is_labeled & is_held_out()).alias("held_out"),
        ),
        training=count_if("training"),
    )
    train_df = examples.filter("training")
    scoring_df = examples.filter(~col("training"))
    prior = (count("*") / (counts["training"] + 1)).alias("share")
    labels = train_df.select(explode("genres").alias("genre"))
    priors, priors_for_join = materialize_with_keys(
        labels.groupBy("genre").agg(prior), "genre", "share"
    )
    top_genre = priors.orderBy(desc("share"), "genre").limit(1)
    fallback = top_genre.withColumns(
        {"word": lit(_NO_WORD_TOKEN), "evidence": lit(0.0)}
    )
    predictions = _predict_genres(
        scoring_df,
        _compute_word_weights(train_df, priors_for_join).unionByName(fallback),
    )

    def holdout_accuracy(prediction_col: str) -> Column:
        is_correct = coalesce(array_contains("genres", col(prediction_col)), lit(False))
        return avg(when(col("held_out"), is_correct.cast("double")))

    scored_df = scoring_df.drop("words").join(predictions, "id", "left")
    suggestions, metrics = materialize_with_metrics(
        scored_df.withColumn("commonest", top_genre.select("genre").scalar()),
        accuracy=holdout_accuracy("genre"),
        baseline=holdout_accuracy("commonest"),
    )
    log.info(
        "Held-out accuracy %(accuracy)s; always the commonest genre %(baseline)s",
        metrics,
    )
    return suggestions.select("id", "held_out", "genre", "confidence"), metrics


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _compute_word_weights(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each significant ``word``'s contribution to the log odds of a ``genre``."""
    words = train_df.select("genres", explode("words").alias("word"))
    word_counts = words.groupBy("word").agg(count("*").alias("films"))
    word_genre_counts = (
        words.select("word", explode("genres").alias("genre"))
        .groupBy("word", "genre")
        .agg(count("*").alias("inside"))
    )
    genre_freq = col("inside")
    doc_freq = col("films")
    prior = col("share")

    def g_test_term(observed: Column, expected: Column) -> Column:
        return zeroifnull(2 * observed * F.log(observed / expected))

    g_statistic = g_test_term(genre_freq, doc_freq * prior) + g_test_term(
        doc_freq - genre_freq, doc_freq * (1 - prior)
    )
    smoothed_prob = (genre_freq + _SMOOTHING * prior) / (doc_freq + _SMOOTHING)
    return (
        word_genre_counts.join(priors, "genre")
        .join(word_counts, "word")
        .filter(
            (genre_freq > doc_freq * prior) & (g_statistic > _SIGNIFICANCE_THRESHOLD)
        )
        .select(
            "word",
            "genre",
            "share",
            (_log_odds(smoothed_prob) - _log_odds(prior)).alias("evidence"),
        )
    )


def _predict_genres(examples: DataFrame, model: DataFrame) -> DataFrame:
    scores = (
        examples.select(
            "id", explode(array_append("words", _NO_WORD_TOKEN)).alias("word")
        )
        .join(materialize_for_join(model), "word")
        .groupBy("id", "genre")
        .agg((_log_odds(F.max("share")) + F.sum("evidence")).alias("log_odds"))
    )
    top_scores = top_n_per_group(scores, ["id"], [desc("log_odds"), "genre"], 1)
    return top_scores.select(
        "id", "genre", (1 / (1 + exp(-col("log_odds")))).alias("confidence")
    )

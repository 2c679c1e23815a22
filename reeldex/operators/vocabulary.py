"""Apply the analyzer chain to DataFrames of titles and descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    equal_null,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from reeldex.functions.analyzer import Analyzer, lowercase_tokens, term_counts
from reeldex.functions.edit_distance import one_edit_keys
from reeldex.functions.evaluation import built_once
from reeldex.functions.stemming import porter_stem, russian_stem, strip_possessive
from reeldex.schema import PROSE_FIELDS
from reeldex.workspace import (
    materialize_with_metrics,
    materialize_for_join,
    repartition_across_cores,
    repartition_small_input,
)

MIN_TYPO_LENGTH = 3


def unpivot_text_fields(documents: DataFrame) -> DataFrame:
    """Unpivot titles and descriptions into rows of ``id``, ``field`` and ``text``."""
    texts = repartition_small_input(documents.select("id", *PROSE_FIELDS), "id")
    return texts.unpivot("id", PROSE_FIELDS, "field", "text")


def analyze_text_fields(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each document's ``title_terms`` and ``description_terms``, preserving token order."""
    texts = repartition_small_input(documents.select("id", *PROSE_FIELDS), "id")
    analyzed = texts.select(
        "id", transform(array(*PROSE_FIELDS), analyzer.terms).alias("terms")
    )
    term_columns = (
        col("terms")[i].alias(f"{field}_terms") for i, field in enumerate(PROSE_FIELDS)
    )
    return analyzed.select("id", *term_columns)


def explode_tokens(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per ``token`` emitted by the analyzer, with its 1-based ``position``."""
    token_with_position = posexplode(analyzer.terms("text")).alias("position", "token")
    tokens = unpivot_text_fields(documents).select("id", "field", token_with_position)
    return tokens.withColumn("position", col("position") + 1)


def count_token_frequencies(documents: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct lowercased ``token``."""
    tokens = unpivot_text_fields(documents).select(
        explode(lowercase_tokens(col("text"))).alias("token")
    )
    return tokens.groupBy("token").agg(count("*").alias("occurrences"))


def get_tokens_changed_by_step(
    documents: DataFrame, analyzer: Analyzer, step: str
) -> DataFrame:
    """Return each ``token`` changed by an analyzer step, with its ``occurrences`` and ``result``.

    The result is null if the step drops the token.
    """
    input_token = explode(analyzer.before(step).terms("text")).alias("token")
    token_counts = (
        unpivot_text_fields(documents)
        .select(input_token)
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    result = explode_outer(analyzer.with_steps((step,)).apply(array("token")))
    return token_counts.withColumn("result", result).filter(
        ~equal_null("token", "result")
    )


def compute_english_stems(frequencies: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute the ``stem`` of each token containing a letter a-z, excluding English stop words."""
    stem = strip_possessive(col("stem"))
    stems = _compute_stems(
        frequencies, "[a-z]", analyzer.english_stop_words, porter_stem(col("token"))
    )
    return stems.withColumn("stem", stem)


def compute_russian_stems(frequencies: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute the ``stem`` of each token containing only Russian letters, excluding Russian stop words."""
    stem = russian_stem(col("token"))
    return _compute_stems(
        frequencies, r"\A[а-яё]+\z", analyzer.russian_stop_words, stem
    )


def _compute_stems(
    frequencies: DataFrame,
    token_pattern: str,
    stop_words: tuple[str, ...],
    stem: Column,
) -> DataFrame:
    token = col("token")
    eligible_tokens = frequencies.filter(
        token.rlike(token_pattern) & ~token.isin(*stop_words)
    )
    return eligible_tokens.select("token", stem.alias("stem"), "occurrences")


def count_stop_word_usage(
    documents: DataFrame, stop_words: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count the tokens ``dropped`` and the ``documents`` affected by each stop word.

    Each stop word list is matched against the output of the preceding analyzer steps.
    """
    stop_words_by_language = {
        "english": analyzer.english_stop_words,
        "russian": analyzer.russian_stop_words,
    }
    text = concat_ws(" ", *PROSE_FIELDS)

    def count_removed_tokens(language: str) -> Column:
        input_tokens = analyzer.before(f"{language}_stop").terms(text)
        removed_tokens = F.filter(
            input_tokens, lambda token: token.isin(*stop_words_by_language[language])
        )
        return struct(
            lit(language).alias("lang"), term_counts(removed_tokens).alias("counts")
        )

    usage = (
        repartition_small_input(documents.select("id", *PROSE_FIELDS), "id")
        .select(inline(array(*map(count_removed_tokens, stop_words_by_language))))
        .select("lang", inline("counts"))
        .groupBy("lang", col("term").alias("word"))
        .agg(F.sum("tf").alias("dropped"), count("*").alias("documents"))
    )
    return stop_words.distinct().join(usage, ["lang", "word"], "left").fillna(0)


def find_likely_typos(dictionary: DataFrame, min_df_ratio: int = 10) -> DataFrame:
    """Find terms one edit away from a term with at least ``min_df_ratio`` times their ``df``.

    ``suggestion`` is the most frequent such neighbor. Terms that share an edit key are all neighbors,
    so keeping only the most frequent term per key avoids a pairwise comparison.
    """
    is_common = col("df") >= min_df_ratio
    term_length = length("term")
    terms, metrics = materialize_with_metrics(
        repartition_across_cores(dictionary.select("term", "df"), "term"),
        reach=F.max(when(is_common, term_length + 1)),
    )

    def explode_edit_keys(term_rows: DataFrame) -> DataFrame:
        return term_rows.select("term", "df", inline(built_once(one_edit_keys, "term")))

    most_frequent_first = struct((-col("df")).alias("rarity"), "term")
    best_per_key = (
        explode_edit_keys(terms.filter(is_common))
        .groupBy("high", "low")
        .agg(F.min(most_frequent_first).alias("best"))
    )
    suggestion_doc_freq = -col("best.rarity")
    return (
        explode_edit_keys(
            terms.filter(term_length.between(MIN_TYPO_LENGTH, metrics["reach"]))
        )
        .join(materialize_for_join(best_per_key), ["high", "low"])
        .filter(suggestion_doc_freq >= min_df_ratio * col("df"))
        .groupBy("term", "df")
        .agg(F.min("best").alias("best"))
        .select(
            "term",
            "df",
            col("best.term").alias("suggestion"),
            suggestion_doc_freq.alias("suggestion_df"),
        )
    )

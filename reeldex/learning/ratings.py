"""Predict a film's rating from its words, genres and persons.

Features are first selected by how far the ratings of their films deviate from the mean. The
selected features stay in a table and are hashed into the input vector of a ridge regression.
"""

import logging

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    sqrt,
    stddev_pop,
    transform,
    when,
)

from reeldex.functions.defaults import array_or_empty
from reeldex.learning.holdout import distinct_words, is_held_out
from reeldex.operators.facets import is_rated
from reeldex.schema import PERSON_FIELDS
from reeldex.workspace import (
    broadcast_if_small,
    pin,
    materialize_with_metrics,
    size_in_bytes,
    repartition_small_input,
)

log = logging.getLogger(__name__)

# Enough buckets to keep hash collisions rare. The bucket limit never causes a feature to be dropped.
_HASH_BUCKETS_PER_FEATURE = 64
_MAX_HASH_BUCKETS = 2**22
# A feature is significant if its films' mean is over this many standard errors from the global mean.
_MIN_Z_SCORE = 2.5
# Pseudo-count: each effect is shrunk as if this many additional films had shown no effect.
_SHRINKAGE = 10


def estimate(documents: DataFrame) -> tuple[DataFrame, dict[str, float | None]]:
    """Predict a rating ``estimate`` from 0 to 10 for unrated and held-out documents.

    Also returns the holdout RMSE as ``error``, and the ``baseline`` RMSE of always predicting
    the training mean.
    """
    train_rating = when(col("training"), col("imdb_rating"))
    examples, rating_stats = materialize_with_metrics(
        repartition_small_input(documents, "id").select(
            "id",
            "imdb_rating",
            _extract_features().alias("traits"),
            (is_rated() & ~is_held_out()).alias("training"),
            (is_rated() & is_held_out()).alias("held_out"),
        ),
        films=count(train_rating),
        mean=avg(train_rating),
        deviation=stddev_pop(train_rating),
    )
    scored_df = _predict(examples, **rating_stats)
    prediction = F.round("prediction", 2)
    clipped = (
        when(prediction < 0, 0.0).when(prediction > 10, 10.0).otherwise(prediction)
    )

    def holdout_rmse(predicted: Column) -> Column:
        return sqrt(avg(when(col("held_out"), (predicted - col("imdb_rating")) ** 2)))

    estimates, metrics = materialize_with_metrics(
        scored_df.select("id", "held_out", "imdb_rating", clipped.alias("estimate")),
        error=holdout_rmse(col("estimate")),
        baseline=holdout_rmse(lit(rating_stats["mean"])),
    )
    log.info("Held-out error %(error)s; always the training mean %(baseline)s", metrics)
    return estimates.drop("imdb_rating"), metrics


def _extract_features() -> Column:
    def prefix_with_field(field: str) -> Column:
        return transform(field, lambda value: concat(lit(f"{field}="), value))

    categorical_fields = ["genres", *(f"{field}.id" for field in PERSON_FIELDS)]
    return concat(distinct_words(), *map(prefix_with_field, categorical_fields))


def _predict(
    examples: DataFrame, films: int, mean: float | None, deviation: float | None
) -> DataFrame:
    """Fit on the ``training`` examples and return the remaining ones with a ``prediction`` column."""
    baseline_df = examples.filter("NOT training").withColumn(
        "prediction", lit(mean).cast("double")
    )
    if not deviation:
        return baseline_df
    features = examples.select(
        "id", "training", "imdb_rating", explode("traits").alias("trait")
    )
    selected_features = _select_significant_features(
        features.filter("training"), mean, deviation
    )
    selected_features, feature_stats = materialize_with_metrics(
        selected_features, n=count("*"), size=size_in_bytes("trait")
    )
    if not feature_stats["n"]:
        return baseline_df
    matched_features = features.join(
        broadcast_if_small(selected_features, feature_stats["size"]), "trait"
    )
    features_by_film = matched_features.groupBy("id").agg(
        collect_list("trait").alias("telling")
    )
    featurized_df = examples.join(features_by_film, "id", "left").withColumn(
        "traits", array_or_empty(col("telling"))
    )

    num_buckets = min(_HASH_BUCKETS_PER_FEATURE * feature_stats["n"], _MAX_HASH_BUCKETS)
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_buckets, binary=True
    )
    encoded_df = pin(encoder.transform(featurized_df).drop("traits", "telling"))
    ridge = LinearRegression(
        labelCol="imdb_rating",
        regParam=_SHRINKAGE / films,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    return ridge.fit(encoded_df.filter("training")).transform(
        encoded_df.filter("NOT training")
    )


def _select_significant_features(
    features: DataFrame, mean: float, deviation: float
) -> DataFrame:
    z_score = F.abs(F.sum(col("imdb_rating") - mean)) / (
        deviation * sqrt(count("*") + _SHRINKAGE)
    )
    feature_scores = features.groupBy("trait").agg(z_score.alias("standard_errors"))
    return feature_scores.filter(col("standard_errors") > _MIN_Z_SCORE).select("trait")

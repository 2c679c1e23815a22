"""Approximate aggregations using mergeable sketches whose size is independent of the input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_micros,
    xxhash64,
)

from reeldex.functions.times import utc_date

# 2**14 HyperLogLog registers give a standard error below 1%.
_REGISTER_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# Pre-aggregate the per-partition sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 512


def estimate_people_per_genre(genres: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the exact ``documents`` count and approximate distinct ``people`` per genre and role.

    Credits are pre-aggregated into sketches, so the genre join sees one row per film and role.
    """
    sketch = hll_sketch_agg(xxhash64("person_id"), _REGISTER_BITS)
    film_sketches = credits.groupBy("id", "role").agg(sketch.alias("sketch"))
    return (
        film_sketches.join(genres, "id")
        .groupBy("genre", "role")
        .agg(
            count("*").alias("documents"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
    )


def estimate_frequent_terms(terms: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return each ``term`` found in at least ``min_share`` of the rows, with estimated ``occurrences``.

    The estimation error is below 25% of ``min_share`` and the reporting threshold is 75% of it,
    so there are no false negatives and no term below half of ``min_share`` is returned.
    """
    report_threshold = 0.75 * min_share
    # The sketch's error stays below 3.5 / max_items_tracked of the total row count.
    max_items_tracked = math.ceil(3.5 / (0.25 * min_share))
    max_results = math.ceil(1 / (0.5 * min_share))
    sketch = call_function(
        "approx_top_k_accumulate", col("term"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_terms = call_function("approx_top_k_estimate", merged_sketch, lit(max_results))
    return (
        terms.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("terms"))
        # Without a grouping key, Spark would also try to merge sketches from empty partitions.
        .groupBy(lit(True))
        .agg(top_terms.alias("top"), F.sum("terms").alias("total_terms"))
        .select(inline("top").alias("term", "occurrences"), "total_terms")
        .filter(col("occurrences") >= report_threshold * col("total_terms"))
    )


def estimate_lag_percentiles(
    changes: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the lag from ``modified`` to ``arrived_at`` per UTC arrival date."""
    timestamped_changes = (
        changes.select("change_id", "arrived_at", "modified").dropna().distinct()
    )
    lag = unix_micros("arrived_at") - unix_micros("modified")
    quantiles = [percentile / 100 for percentile in percentiles]
    daily_stats = timestamped_changes.groupBy(
        utc_date(col("arrived_at")).alias("arrival_day")
    ).agg(
        count("*").alias("changes"),
        percentile_approx(lag, quantiles, _PERCENTILE_ACCURACY).alias("lags"),
    )
    percentile_lags = inline(arrays_zip(lit(list(percentiles)), "lags")).alias(
        "percentile", "lag_micros"
    )
    return daily_stats.select("*", percentile_lags).select(
        "arrival_day", "percentile", "changes", "lag_micros"
    )

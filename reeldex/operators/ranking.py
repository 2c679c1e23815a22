"""Ranks, row numbers and running aggregates that avoid shuffling a whole group into one task."""

import json
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    zeroifnull,
)

from reeldex.operators.sieve import will_broadcast, split_possible_duplicates
from reeldex.workspace import pin, materialize_for_join

SortOrder = Sequence[Column | str]


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key; nulls rank lowest."""
    newest_first = [desc_nulls_last(column) for column in version]
    return top_n_per_group(rows, key, newest_first, 1, name="_recency").drop("_recency")


def latest_in_place(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Like ``latest_per_key``, for wide stored rows with few duplicate keys; most unique rows skip the shuffle."""
    if will_broadcast(rows.select(*key)):
        return latest_per_key(rows, key, version)
    possible_duplicates, unique_rows = split_possible_duplicates(rows, *key)
    return latest_per_key(possible_duplicates, key, version).unionByName(unique_rows)


def top_n_per_group(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: SortOrder,
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each input partition before the
    shuffle. Larger limits use range partitioning instead, which splits large groups across tasks.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        rank = row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
        return rows.withColumn(name, rank).filter(col(name) <= limit)
    numbered = with_row_number(rows, [*group_columns, *order], "_position")
    group_starts = numbered.groupBy(*group_columns).agg(
        F.min("_position").alias("_start")
    )
    rank = col("_position") - col("_start") + 1
    top_rows = numbered.join(
        materialize_for_join(group_starts), list(group_columns)
    ).filter(rank <= limit)
    return top_rows.select(*rows.columns, rank.cast("int").alias(name))


def top_n_overall(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``rank``; each task emits only its local top rows."""
    top_rows = with_row_number(rows.orderBy(*order).limit(limit), order, "rank")
    return top_rows.withColumn("rank", col("rank").cast("int"))


def with_row_number(
    rows: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a consecutive 1-based row number across all partitions. ``order`` must have no ties."""
    partitioned = _range_partition_and_sort(rows, order)
    prefix_count = coalesce(_compute_range_prefix(partitioned, count("*"), add), lit(0))
    return partitioned.select(
        *rows.columns, (prefix_count + col("_offset") + 1).alias(name)
    )


def with_preceding_sum(
    rows: DataFrame, order: SortOrder, value_column: str, name: str
) -> DataFrame:
    """Add the sum of an integer column over all preceding rows; 0 for the first row."""
    partitioned = _range_partition_and_sort(rows, order)
    prefix_sum = _compute_range_prefix(partitioned, F.sum(value_column), add)
    local_sum = F.sum(value_column).over(_preceding_rows_window())
    return partitioned.select(
        *rows.columns, (zeroifnull(prefix_sum) + zeroifnull(local_sum)).alias(name)
    )


def with_preceding_max(
    rows: DataFrame, order: SortOrder, value_column: str, name: str
) -> DataFrame:
    """Add the maximum of an integer column over all preceding rows; null if there is none."""
    partitioned = _range_partition_and_sort(rows, order)
    prefix_max = _compute_range_prefix(partitioned, F.max(value_column), max)
    local_max = F.max(value_column).over(_preceding_rows_window())
    return partitioned.select(
        *rows.columns, greatest(prefix_max, local_max).alias(name)
    )


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort rows, adding the partition id as ``_range`` and the index in it as ``_offset``.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    partition_id = spark_partition_id()
    # monotonically_increasing_id stores the row index in the lower 33 bits and the partition id above them.
    offset = monotonically_increasing_id() - shiftleft(partition_id.cast("long"), 33)
    return pin(
        rows.orderBy(*order).withColumns({"_range": partition_id, "_offset": offset})
    )


def _compute_range_prefix(
    partitioned: DataFrame, agg_expr: Column, combine: Callable[[int, int], int]
) -> Column:
    """Combine the aggregates of all partitions before a row's own. Collects one value per partition to the driver."""
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).dropna().collect())
    prefixes: list[int | None] = [None]
    for partition_id in range(max(totals, default=-1) + 1):
        acc = prefixes[-1]
        if partition_id in totals:
            acc = (
                totals[partition_id]
                if acc is None
                else combine(acc, totals[partition_id])
            )
        prefixes.append(acc)
    prefix_array = from_json(lit(json.dumps(prefixes)), "array<bigint>")
    return prefix_array[least(col("_range"), lit(len(prefixes) - 1))]


def _preceding_rows_window() -> WindowSpec:
    return (
        Window.partitionBy("_range")
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

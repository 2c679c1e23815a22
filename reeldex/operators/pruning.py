"""Bounded-size pushdown predicates that let a scan skip rows a downstream join would discard."""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

MAX_IN_LIST_VALUES = 2000
_NUM_RANGES = 24
# Parquet checks each value of an IN list this short against its statistics, but only the min and max of
# a longer list. A few short lists are worth the extra per-row cost.
_SHORT_LIST, _SHORT_LISTS = 10, 8


def build_pushdown_filter(
    keys: DataFrame, column: str, row_count: int, within: str | None = None
) -> Column:
    """Build a predicate matching every value in a string or integer column of ``keys``, with few false positives.

    ``row_count`` is the measured size of ``keys``. Small inputs produce IN lists and larger ones
    produce BETWEEN ranges. If ``within`` names a low-cardinality column, a separate predicate is
    built for each of its values.
    """
    values = (
        keys.select(col(within) if within else lit(""), column)
        .toDF("group", "value")
        .dropna()
    )
    terms_by_group: dict[str, list[str]] = {}
    if row_count <= MAX_IN_LIST_VALUES:
        for group, value in sorted(set(values.collect())):
            terms_by_group.setdefault(group, []).append(_to_sql_literal(value))
        predicates = {
            group: _build_in_predicate(column, literals)
            for group, literals in terms_by_group.items()
        }
    else:
        partitioned = values.repartitionByRange(
            _NUM_RANGES, "group", "value"
        ).withColumn("n", spark_partition_id())
        for group, _, low, high in (
            partitioned.groupBy("group", "n")
            .agg(F.min("value"), F.max("value"))
            .collect()
        ):
            terms_by_group.setdefault(group, []).append(
                f"`{column}` BETWEEN {_to_sql_literal(low)} AND {_to_sql_literal(high)}"
            )
        predicates = {
            group: " OR ".join(ranges) for group, ranges in terms_by_group.items()
        }
    if within:
        predicates = {
            key: f"`{within}` = {_to_sql_literal(key)} AND ({sql})"
            for key, sql in predicates.items()
        }
    return expr(" OR ".join(predicates.values()) or "false")


def _build_in_predicate(column: str, literals: list[str]) -> str:
    chunks = (
        batched(literals, _SHORT_LIST)
        if len(literals) <= _SHORT_LIST * _SHORT_LISTS
        else [literals]
    )
    return " OR ".join(f"`{column}` IN ({', '.join(chunk)})" for chunk in chunks)


def _to_sql_literal(value: str | int) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded so that they need no escaping."""
    return (
        f"CAST(X'{value.encode().hex()}' AS STRING)"
        if isinstance(value, str)
        else f"{value:d}"
    )

"""Helpers that checkpoint an operator's intermediate results and clean up upstream shuffle files."""

from typing import Any

from pyspark.sql import Column, DataFrame

from reeldex.workspace import broadcast_if_small, observed, pin, size_in_bytes

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint and let Spark delete its upstream shuffle files.

    Those files are never read again, so a job only needs enough disk space for its largest step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Create a new DataFrame, since the setting is read at construction time.
        rows = rows.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return pin(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics over it in the same pass."""
    observed_df, observation = observed(rows, **metrics)
    return materialize(observed_df), observation.get


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize the derived side of a join, and broadcast it if its measured size is small enough.

    Otherwise both sides go through a new shuffle, where adaptive query execution splits skewed keys.
    """
    materialized_df, metrics = materialize_with_metrics(
        rows, size=size_in_bytes(*rows.columns)
    )
    return broadcast_if_small(materialized_df, metrics["size"])

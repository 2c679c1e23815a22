"""Helpers to materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    xxhash64,
)

# Stored rows consist largely of hexadecimal IDs, which the default codec cannot compress.
PARQUET_CODEC = "zstd"

_BYTES_PER_VALUE = 16
_BYTES_PER_TASK = 128 * 1024 * 1024
_SMALL_INPUT_MAX_FILES = 64


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session on one machine may leave the setting out; it then gets a temporary folder, which
    goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reeldex-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reeldex-{uuid4().hex}/{label}"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint so that all later actions see the same rows.

    A checkpoint retains its plan's size estimate. Loops that join their own results would compound
    these estimates without bound, so they must use ``save_table`` in every iteration.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def observed(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action on the DataFrame."""
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *aliased_metrics), observation


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = observed(rows, **metrics)
    return pin(observed_df), observation.get


def size_in_bytes(*columns: str) -> Column:
    """Return an aggregate expression that estimates the in-memory size of the given columns."""
    text = concat_ws("", *(col(column).cast("string") for column in columns))
    return coalesce(F.sum(octet_length(text) + _BYTES_PER_VALUE * len(columns)), lit(0))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Ask for a broadcast only within ``spark.sql.autoBroadcastJoinThreshold``; else the join shuffles.

    Adaptive execution would find the same out, but only after it has shuffled the other side.
    """
    return broadcast(rows) if size_bytes <= broadcast_limit(rows.sparkSession) else rows


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize the derived side of a join against a large or skewed table.

    A small result is broadcast, which avoids shuffling the large table. Otherwise, both sides are
    shuffled immediately before the join, which is the plan shape AQE needs to split a skewed key
    across tasks.
    """
    materialized_df, metrics = materialize_with_metrics(
        rows, size=size_in_bytes(*rows.columns)
    )
    return broadcast_if_small(materialized_df, metrics["size"])


def materialize_with_keys(
    rows: DataFrame, *key_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed DataFrame and its join keys, prepared as in ``materialize_for_join``."""
    materialized_df, metrics = materialize_with_metrics(
        rows, size=size_in_bytes(*key_columns)
    )
    return materialized_df, broadcast_if_small(
        materialized_df.select(*key_columns), metrics["size"]
    )


def repartition_across_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before an operation that explodes each row into many.

    AQE sizes tasks by their input, so it would otherwise coalesce this work into too few tasks.
    """
    spark = rows.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(n_tasks, xxhash64(key))


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Larger inputs already have enough parallelism and are not shuffled.
    """
    # Keep the file list in the JVM, since a large table has too many file names to fetch.
    spark = rows.sparkSession
    files = rows._jdf.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < min(n_cores, _SMALL_INPUT_MAX_FILES):
        return rows
    resolved_paths = (resolve_hadoop_path(spark, unquote(file)) for file in files)
    total_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    return (
        rows.repartition(n_cores, key)
        if total_bytes < n_cores * _BYTES_PER_TASK
        else rows
    )

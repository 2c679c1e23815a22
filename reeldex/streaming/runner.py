"""Helpers to read feeds as streams, run a job on each micro-batch and replay recorded feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from reeldex.sources.tables import SCHEMAS

POLL_INTERVAL = "60 seconds"
# Approximate input size limit per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 8 * 1024**3

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    If ``interval`` is None, the query processes all available data and stops. Output tables record
    the last batch they committed, so they must be kept or reset together with the checkpoint.
    """

    checkpoint: str
    interval: str | None = POLL_INTERVAL

    def run(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. A restart may replay the last batch."""
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).foreachBatch(handler).start()


class StreamJob(Protocol):
    """A job that consumes one or more feeds. ``feeds`` names the tables that define their schemas."""

    feeds: tuple[str, ...]

    def start(self, rows: DataFrame, progress: Progress) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""


def follow(
    spark: SparkSession, job: StreamJob, inbox: str, progress: Progress
) -> StreamingQuery:
    """Start a job on Parquet files arriving in ``inbox``. Multiple feeds each use their own subdirectory."""
    streams = (
        spark.readStream.schema(SCHEMAS[feed])
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(path)
        for feed, path in _inbox_paths(job, inbox).items()
    )
    return job.start(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams),
        progress,
    )


def replay(
    job: StreamJob,
    feed_dfs: Mapping[str, DataFrame],
    work_dir: str,
    num_windows: int = 3,
) -> None:
    """Backfill a streaming job from recorded feeds.

    The feeds are split into equal ``arrived_at`` windows. Each window is written to an inbox under
    ``work_dir``; the job then resumes from its checkpoint, processes the window and stops.
    """
    times = reduce(
        DataFrame.union,
        (df.select(unix_micros("arrived_at")) for df in feed_dfs.values()),
    )
    min_time, max_time = (
        times.toDF("time").agg(F.min("time"), F.max("time")).collect()[0]
    )
    if min_time is None:
        return
    window_size = (max_time - min_time) // num_windows + 1
    inbox = f"{work_dir}/inbox"
    config = Progress(f"{work_dir}/checkpoint", interval=None)
    for start in range(min_time, max_time + 1, window_size):
        bounds = [
            timestamp_micros(lit(micros)) for micros in (start, start + window_size - 1)
        ]
        for feed, path in _inbox_paths(job, inbox).items():
            feed_dfs[feed].filter(col("arrived_at").between(*bounds)).write.mode(
                "append"
            ).parquet(path)
        follow(times.sparkSession, job, inbox, config).awaitTermination()


def _inbox_paths(job: StreamJob, inbox: str) -> dict[str, str]:
    return {
        feed: f"{inbox}/{feed}" if len(job.feeds) > 1 else inbox for feed in job.feeds
    }

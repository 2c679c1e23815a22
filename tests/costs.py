"""Shuffle cost measurement based on the session's in-memory task metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_METRICS = {
    "shuffled_rows": "shuffleWriteRecords",
    "shuffled_bytes": "shuffleWriteBytes",
}


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with ``shuffled_rows`` and ``shuffled_bytes`` of the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    # Long-running sessions quickly evict skipped stages. They cost nothing, so ignore missing stages.
    for stage_id in filter(
        sc.statusTracker().getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update(
            {name: getattr(stage, metric)() for name, metric in _METRICS.items()}
        )
    assert totals, "No stage was measured"

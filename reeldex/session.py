"""SparkSession setup with the recommended configuration for reeldex jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cycles and micro-batches repeat the same plans. With a larger codegen cache and one class loader
    # shared by the session and its streams, generated code is compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A service checkpoints a few DataFrames per cycle; let Spark delete them once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96 encoding, this supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with ``settings`` overriding the defaults."""
    builder = SparkSession.builder.appName("reeldex").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (
        SparkSession.getActiveSession()
        or (builder.master(master) if master else builder).getOrCreate()
    )

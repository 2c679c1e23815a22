"""Batch boundaries, backlog and missed changes for incremental loads with a cursor on ``modified``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    timestamp_micros,
    unix_micros,
    when,
)

from reeldex.functions.times import (
    HOUR,
    MINUTE,
    MIN_TIMESTAMP,
    timestamp_literal,
    parse_cursor,
    period_start,
    utc_iso,
)
from reeldex.operators.ranking import (
    with_row_number,
    with_preceding_max,
    with_preceding_sum,
)
from reeldex.workspace import pin, materialize_for_join

BATCH_SIZE = 100


def add_change_position(films: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` column, ordered by ``modified`` and then ``id``."""
    return with_row_number(films, ["modified", "id"])


def compute_batch_boundaries(
    films: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split films into batches in modification order and return the boundaries of each batch.

    ``safe_cursor`` is false when the next batch starts at this batch's ``high_water`` timestamp,
    because resuming strictly after that timestamp would skip films.
    """
    numbered = add_change_position(films.select("id", "modified"))
    batch_no = expr(f"(position - 1) div {batch_size:d}") + 1
    batches = pin(
        numbered.groupBy(batch_no.alias("batch_no")).agg(
            count("*").alias("films"),
            min_by("id", "position").alias("first_id"),
            max_by("id", "position").alias("last_id"),
            F.max("modified").alias("high_water"),
            F.min("modified").alias("low_water"),
        )
    )
    next_batches = batches.select(col("batch_no") - 1, "low_water").toDF(
        "batch_no", "next_start"
    )
    is_safe = ~col("high_water").eqNullSafe(col("next_start"))
    return (
        batches.join(next_batches, "batch_no", "left")
        .withColumn("safe_cursor", is_safe)
        .drop("low_water", "next_start")
    )


def parse_cursors(job_states: DataFrame) -> DataFrame:
    """Parse each job's ``cursor``, falling back to ``MIN_TIMESTAMP`` if it is not ``valid``."""
    parsed = job_states.select(
        "job_name", parse_cursor(col("last_modified")).alias("cursor")
    )
    return parsed.select(
        "job_name",
        col("cursor").isNotNull().alias("valid"),
        coalesce("cursor", timestamp_literal(MIN_TIMESTAMP)).alias("cursor"),
    )


def compute_backlog(job_states: DataFrame, films: DataFrame) -> DataFrame:
    """Return each job's ``pending`` film count and the cursor it would have after loading them.

    Cursors and modification times are unioned into one timeline and counted with a running sum
    in descending order, which avoids joining jobs to films. Only hours that contain a cursor need
    exact timestamps; every other hour is aggregated to one row before the shuffle.
    """
    cursors = pin(parse_cursors(job_states))
    cursor_hours = cursors.select(period_start(col("cursor"), HOUR), lit(True)).toDF(
        "hour", "exact"
    )
    modified_times = films.select(
        "modified", period_start(col("modified"), HOUR).alias("hour")
    ).dropna()
    film_counts = (
        modified_times.join(
            materialize_for_join(cursor_hours.distinct()), "hour", "left"
        )
        .groupBy(
            when(col("exact"), col("modified")).otherwise(col("hour")).alias("cursor")
        )
        .agg(count("*").alias("films"))
    )
    timeline = cursors.unionByName(film_counts, allowMissingColumns=True)
    latest_first = [desc("cursor"), asc_nulls_last("job_name")]
    jobs = with_preceding_sum(timeline, latest_first, "films", "pending").dropna(
        subset="job_name"
    )
    max_modified = films.agg(F.max("modified")).scalar()
    with_next_cursor = jobs.withColumn("next", greatest("cursor", max_modified))
    return with_next_cursor.select(
        "job_name",
        "valid",
        utc_iso(col("cursor")).alias("cursor_iso"),
        "pending",
        utc_iso(col("next")).alias("next_cursor_iso"),
    )


def find_missed_changes(
    films: DataFrame, changes: DataFrame, poll_interval: timedelta = MINUTE
) -> DataFrame:
    """Return the changes that a ``modified > cursor`` filter would never select.

    ``cursor_at`` is the cursor value on arrival, and ``reason`` is ``no_time``, ``tie`` or ``late``.
    """
    polled_changes = changes.select(
        "change_id",
        "id",
        "modified",
        period_start(col("arrived_at"), poll_interval).alias("poll"),
    )
    polls = polled_changes.groupBy("poll").agg(
        F.max(unix_micros("modified")).alias("seen")
    )
    initial_cursor = films.agg(F.max("modified")).scalar()
    cursors = with_preceding_max(polls, ["poll"], "seen", "seen_earlier").select(
        "poll",
        greatest(timestamp_micros("seen_earlier"), initial_cursor).alias("cursor_at"),
    )
    lag_micros = unix_micros("cursor_at") - unix_micros("modified")
    reason = (
        when(col("modified").isNull(), "no_time")
        .when(lag_micros == 0, "tie")
        .when(lag_micros > 0, "late")
    )
    classified = polled_changes.join(materialize_for_join(cursors), "poll").withColumns(
        {"reason": reason, "behind_micros": lag_micros}
    )
    return classified.filter(col("reason").isNotNull()).drop("poll").distinct()

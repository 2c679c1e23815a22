"""Streaming jobs over the change feed: saved search alerts and hourly metrics.

Both stay exact no matter how late a row or its duplicate arrives. Each batch is deduplicated, then
checked against receipt tables of processed keys. The keys increase over time, so old files can be
skipped. Results are committed before receipts; a retried batch uses its batch ID to skip writes
that were already committed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from reeldex.functions.analyzer import Analyzer
from reeldex.functions.times import HOUR, MICROSECOND, MINUTE, period_start
from reeldex.operators.documents import fill_defaults
from reeldex.schema import PROSE_FIELDS
from reeldex.search.matching import query_terms
from reeldex.sinks.collection import Collection
from reeldex.streaming.runner import Progress
from reeldex.workspace import materialize_for_join

LATENESS_THRESHOLD = MINUTE

_ALERT_SCHEMA = "request_id bigint, id string, first_change_id bigint, changes bigint"
_METRICS_SCHEMA = (
    "hour bigint, deliveries bigint, changes bigint, untimed bigint, late bigint, "
    "films bigint, high_water timestamp"
)


class SearchAlerts:
    """Stores one alert per saved search and film when any version of the film matches.

    Saved searches are the ``match`` requests on the title or description.
    """

    feeds = ("film_change",)

    def __init__(self, requests: DataFrame, analyzer: Analyzer, path: str) -> None:
        saved_searches = requests.filter(
            (col("kind") == "match") & col("field_name").isin(PROSE_FIELDS)
        )
        terms = query_terms(saved_searches, analyzer, "request_id")
        self.analyzer = analyzer
        self.watched_terms = materialize_for_join(
            terms.select("request_id", "field", "query_term")
        )
        self.alerts = Collection.create(
            requests.sparkSession, path, _ALERT_SCHEMA, ["id", "request_id"]
        )
        self.counted = _create_receipt_collection(
            requests.sparkSession, f"{path}/changes", change_id="bigint"
        )

    def start(self, changes: DataFrame, config: Progress) -> StreamingQuery:
        """Start a streaming query over ``film_change`` rows, checking all versions, not just the latest."""
        return config.run(changes.dropna(subset="modified"), self.apply)

    def apply(self, changes: DataFrame, step: int) -> None:
        """Create or update alerts for changes that have not been processed yet."""
        texts = fill_defaults(changes).select("change_id", "id", *PROSE_FIELDS)
        new_changes = self.counted.missing(texts.distinct())
        terms = explode(array_distinct(self.analyzer.terms("text")))
        alerts = (
            new_changes.unpivot(["change_id", "id"], PROSE_FIELDS, "field", "text")
            .select("change_id", "id", "field", terms.alias("query_term"))
            .join(self.watched_terms, ["field", "query_term"])
            .groupBy("request_id", "id")
            .agg(
                F.min("change_id").alias("first_change_id"),
                count_distinct("change_id").alias("changes"),
            )
        )
        self.alerts.add(alerts, step, first_change_id=F.min)
        self.counted.upsert(new_changes.select("change_id"), step)


class FeedMetrics:
    """Tracks change feed metrics per UTC hour of arrival.

    Covers volume, duplicates, late rows, rows with a null ``modified``, and the high-water mark.
    """

    feeds = ("film_change",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.hours = Collection.create(spark, path, _METRICS_SCHEMA, ["hour"])
        self.counted_changes = _create_receipt_collection(
            spark, f"{path}/changes", change_id="bigint"
        )
        self.counted_films = _create_receipt_collection(
            spark, f"{path}/films", hour="bigint", id="string"
        )

    def start(self, changes: DataFrame, config: Progress) -> StreamingQuery:
        """Start a streaming query over ``film_change`` rows."""
        return config.run(changes, self.apply)

    def apply(self, changes: DataFrame, step: int) -> None:
        """Update the hourly metrics with a batch's deliveries and any changes and films not yet counted."""
        hour = unix_micros(period_start(col("arrived_at"), HOUR)).alias("hour")
        is_late = (
            unix_micros("arrived_at") - unix_micros("modified")
            > LATENESS_THRESHOLD // MICROSECOND
        )
        events = changes.select(
            hour, "change_id", "id", "modified", is_late.alias("late")
        )
        new_changes = self.counted_changes.missing(events.distinct())
        new_films = self.counted_films.missing(events.select("hour", "id").distinct())
        deliveries = events.groupBy("hour").agg(
            count("*").alias("deliveries"), F.max("modified").alias("high_water")
        )
        change_counts = new_changes.groupBy("hour").agg(
            count("*").alias("changes"),
            count_if(isnull("modified")).alias("untimed"),
            count_if("late").alias("late"),
        )
        film_counts = new_films.groupBy("hour").agg(count("*").alias("films"))
        deltas = (
            deliveries.join(change_counts, "hour", "left")
            .join(film_counts, "hour", "left")
            .fillna(0)
        )
        self.hours.add(deltas, step, high_water=F.max)
        self.counted_films.upsert(new_films, step)
        self.counted_changes.upsert(new_changes.select("change_id"), step)

    def read(self) -> DataFrame:
        """Return the metrics for each ``hour_start`` that received rows."""
        return (
            self.hours.read()
            .select(timestamp_micros("hour").alias("hour_start"), "*")
            .drop("hour")
        )


def _create_receipt_collection(
    spark: SparkSession, path: str, **key_columns: str
) -> Collection:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in key_columns.items())
    return Collection.create(
        spark, path, schema, list(key_columns), sorted_by=list(key_columns)
    )

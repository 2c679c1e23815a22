"""Query plans that replay recorded feeds through the streaming jobs, restarting before each micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from reeldex.jobs.intake import Intake
from reeldex.plans import inputs
from reeldex.schema import DOCUMENT_FIELDS
from reeldex.sources.catalog import read_catalog, read_films
from reeldex.sources.tables import read_analyzer, read_table
from reeldex.streaming.counts import LiveDictionary, LiveGenreFacet
from reeldex.streaming.documents import (
    CatalogEdits,
    CatalogSync,
    FilmChanges,
    Submissions,
)
from reeldex.streaming.monitoring import FeedMetrics, SearchAlerts
from reeldex.streaming.runner import StreamJob, replay
from reeldex.workspace import new_scratch_path


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay film changes into a loaded collection and return the latest version of each film."""
    collection = inputs.create_loaded_sync(spark, data_dir).collection
    _replay_feeds(
        spark, data_dir, FilmChanges(collection, lambda: read_catalog(spark, data_dir))
    )
    return collection.read().drop("change_id")


def stream_dependent_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay renames and link changes into a loaded collection and return its documents."""
    collection = inputs.create_loaded_sync(spark, data_dir).collection
    _replay_feeds(
        spark, data_dir, CatalogEdits(collection, lambda: read_catalog(spark, data_dir))
    )
    return collection.read().select(*DOCUMENT_FIELDS)


def stream_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay film changes and catalog edits together; return the latest versions with updated names and links."""
    collection = inputs.create_loaded_sync(spark, data_dir).collection
    _replay_feeds(
        spark, data_dir, CatalogSync(collection, lambda: read_catalog(spark, data_dir))
    )
    return collection.read().drop("change_id")


def stream_bulk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay submitted items and return the accepted and rejected counts and stored values for each id."""
    submission_store = Intake(spark, new_scratch_path(spark, "intake"))
    _replay_feeds(spark, data_dir, Submissions(submission_store))
    stored_df = submission_store.documents.read().select(
        "id", "item_id", "title", "imdb_rating"
    )
    return submission_store.tally().join(stored_df, "id", "left")


def stream_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay film changes and return the term statistics for titles and descriptions."""
    films_df = read_films(spark, data_dir)
    analyzer = read_analyzer(spark, data_dir)
    job = LiveDictionary(films_df, analyzer, new_scratch_path(spark, "dictionary"))
    _replay_feeds(spark, data_dir, job)
    return job.read()


def stream_genre_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents per genre before and after the stream of edits."""
    catalog = read_catalog(spark, data_dir).changed_since(None)
    job = LiveGenreFacet(catalog, new_scratch_path(spark, "facet"))
    _replay_feeds(spark, data_dir, job)
    return job.read()


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay film changes and return the alerts triggered for saved searches."""
    requests_df = inputs.requests(spark, data_dir)
    analyzer = read_analyzer(spark, data_dir)
    job = SearchAlerts(requests_df, analyzer, new_scratch_path(spark, "alerts"))
    _replay_feeds(spark, data_dir, job)
    return job.alerts.read().select("request_id", "id", "first_change_id", "changes")


def stream_sync_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay film changes and return hourly volume and late-arrival metrics."""
    job = FeedMetrics(spark, new_scratch_path(spark, "metrics"))
    _replay_feeds(spark, data_dir, job)
    return job.read()


def _replay_feeds(spark: SparkSession, data_dir: str, job: StreamJob) -> None:
    replay(
        job,
        {feed: read_table(spark, data_dir, feed) for feed in job.feeds},
        new_scratch_path(spark, "replay"),
    )

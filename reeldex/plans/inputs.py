"""Input loaders and setup helpers shared across plans."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeldex.functions.analyzer import Analyzer
from reeldex.jobs.sync import Sync
from reeldex.operators.documents import (
    build_documents,
    get_document_credits,
    get_document_genres,
    fill_defaults,
)
from reeldex.schema import COLLECTION_NAME, DOCUMENT_FIELDS, INDEXED_FIELDS
from reeldex.search.index import SearchIndex
from reeldex.search.stored_index import StoredIndex
from reeldex.sources.catalog import read_catalog, read_films
from reeldex.sources.tables import read_analyzer, read_table
from reeldex.workspace import new_scratch_path

# Default cursor for the plans that demonstrate an incremental extract.
DEFAULT_CURSOR = datetime(2024, 1, 1, tzinfo=UTC)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full-load documents on the fly, one per film with a non-null ``modified``."""
    catalog = read_catalog(spark, data_dir).changed_since(None)
    return build_documents(catalog).select(*DOCUMENT_FIELDS)


def load_base_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the document fields that come directly from the film table."""
    return fill_defaults(read_films(spark, data_dir)).select(
        "id", "imdb_rating", "title", "description"
    )


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per document and genre."""
    tables = (
        read_table(spark, data_dir, name) for name in ("genre_film_work", "genre")
    )
    return get_document_genres(read_films(spark, data_dir), *tables)


def load_document_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per director, actor or writer credit of each document."""
    tables = (
        read_table(spark, data_dir, name) for name in ("person_film_work", "person")
    )
    return get_document_credits(read_films(spark, data_dir), *tables)


def index(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = INDEXED_FIELDS
) -> SearchIndex:
    """Build a search index on the given document fields, scanning only the tables they need."""
    return SearchIndex.build(
        documents(spark, data_dir), read_analyzer(spark, data_dir), fields
    )


def requests(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    """Load the saved search requests, optionally filtered by ``kind``."""
    search_requests = read_table(spark, data_dir, "search_request")
    return search_requests.filter(col("kind") == kind) if kind else search_requests


def create_sync(spark: SparkSession, base_dir: str, **options) -> Sync:
    """Create an incremental sync that stores its collection and state under ``base_dir``."""
    return Sync(spark, f"{base_dir}/{COLLECTION_NAME}", f"{base_dir}/state", **options)


def create_loaded_sync(spark: SparkSession, data_dir: str) -> Sync:
    """Create a sync in a new scratch directory and run its initial full load."""
    sync = create_sync(spark, new_scratch_path(spark, "sync"))
    sync.run_cycle(read_catalog(spark, data_dir).changed_since)
    return sync


def create_stored_index(documents_df: DataFrame, analyzer: Analyzer) -> StoredIndex:
    """Build a full index of the given documents and persist it in a new scratch directory."""
    spark = documents_df.sparkSession
    stored_index = StoredIndex.create(spark, new_scratch_path(spark, "index"), analyzer)
    stored_index.update(documents_df)
    return stored_index

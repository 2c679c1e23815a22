"""Plans for loading documents from relational tables, raw extracts and incremental batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reeldex.jobs import extract_load
from reeldex.operators.cursors import compute_batch_boundaries, add_change_position
from reeldex.operators.documents import (
    build_documents,
    denormalize_films,
    prune_catalog_to_films,
)
from reeldex.operators.sieve import sparse_left_join
from reeldex.operators.versions import get_latest_versions, with_upsert_outcomes
from reeldex.plans import inputs
from reeldex.schema import COLLECTION_NAME, DOCUMENT_FIELDS, VERSIONED_DOCUMENT_SCHEMA
from reeldex.sinks.collection import Collection
from reeldex.sources.catalog import Catalog, read_catalog, read_films
from reeldex.sources.feed import read_feed
from reeldex.sources.tables import read_table
from reeldex.workspace import new_scratch_path


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per film to a new collection and return the stored documents."""
    return (
        inputs.create_loaded_sync(spark, data_dir)
        .collection.read()
        .select(*DOCUMENT_FIELDS)
    )


def extract_changed_films(
    spark: SparkSession, data_dir: str, cursor: datetime = inputs.DEFAULT_CURSOR
) -> DataFrame:
    """Return the films changed since ``cursor`` with their genres and credits, numbered oldest first."""
    changed_catalog = read_catalog(spark, data_dir).changed_since(cursor)
    changed_catalog = prune_catalog_to_films(changed_catalog) or changed_catalog
    positions = add_change_position(
        changed_catalog.film_work.select("id", "modified")
    ).drop("modified")
    return denormalize_films(changed_catalog).join(positions, "id")


def ordered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a full load into batches of 100 and flag those after which the cursor is safe to commit."""
    return compute_batch_boundaries(read_films(spark, data_dir))


def transform_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform valid extract rows into documents, quarantining invalid rows and persons."""
    extract = read_table(spark, data_dir, "film_extract")
    transformed = extract_load.transform(extract, new_scratch_path(spark, "extract"))
    return transformed.documents.select("row_id", *DOCUMENT_FIELDS)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into a new collection and return audit counts covering every input row."""
    output_dir = new_scratch_path(spark, "extract")
    transformed = extract_load.transform(
        read_table(spark, data_dir, "film_extract"), output_dir
    )
    return extract_load.load(transformed, f"{output_dir}/{COLLECTION_NAME}")


def upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire change feed into a loaded collection and return each document's outcome."""
    feed = read_feed(spark, data_dir)
    collection = inputs.create_loaded_sync(spark, data_dir).collection
    before = collection.read()
    batch = collection.upsert(_build_changed_documents(feed.changes, feed.snapshot))
    merged = collection.read().select("id", "title", "description", "imdb_rating")
    return with_upsert_outcomes(merged, before, batch)


def compact_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full load and one batch per day of changes, then compact to the latest versions.

    ``batch_no`` is the document's source batch, and ``dropped`` counts its discarded versions.
    """
    feed = read_feed(spark, data_dir)
    path = new_scratch_path(spark, COLLECTION_NAME)
    collection = Collection.create(
        spark, path, VERSIONED_DOCUMENT_SCHEMA, version=["modified"]
    )
    collection.max_folders = None
    collection.upsert(build_documents(feed.snapshot.changed_since(None)))
    for day in feed.arrival_days():
        collection.upsert(
            _build_changed_documents(feed.arrivals_on(day), feed.snapshot)
        )
    dropped_counts = (
        collection.history().groupBy("id").agg((count("*") - 1).alias("dropped"))
    )
    collection.compact()
    compacted = collection.read_with_batches().drop("change_id")
    return sparse_left_join(
        compacted, dropped_counts.filter("dropped > 0"), "id"
    ).fillna({"dropped": 0})


def _build_changed_documents(changes: DataFrame, catalog: Catalog) -> DataFrame:
    changed_catalog = catalog.with_films(get_latest_versions(changes))
    return build_documents(prune_catalog_to_films(changed_catalog) or changed_catalog)

"""Plans for building, inspecting and updating the inverted index."""

from pyspark.sql import DataFrame, SparkSession

from reeldex.functions.analyzer import POSSESSIVE_FIRST_STEPS
from reeldex.jobs.changes import upsert_newer
from reeldex.operators.sieve import semi_join
from reeldex.operators.versions import filter_new_or_changed
from reeldex.plans import inputs
from reeldex.schema import INDEXED_FIELDS
from reeldex.search.index import (
    build_postings,
    diff_document_frequencies,
    build_dictionary_with_doc_counts,
    source_columns,
)
from reeldex.sources.feed import read_feed
from reeldex.sources.tables import read_analyzer
from reeldex.workspace import new_scratch_path, save_table


def term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postings for all documents and fields without persisting them."""
    return build_postings(
        inputs.documents(spark, data_dir), read_analyzer(spark, data_dir)
    )


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a collection, persist its index and return the stored postings."""
    stored_documents = inputs.create_loaded_sync(spark, data_dir).collection.read()
    return (
        inputs.create_stored_index(stored_documents, read_analyzer(spark, data_dir))
        .read()
        .postings
    )


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms of each field with their frequencies."""
    return build_dictionary_with_doc_counts(term_table(spark, data_dir))


def field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, distinct term count and average length of each field."""
    return inputs.index(spark, data_dir).field_statistics()


def bm25_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BM25 weight of each posting."""
    return inputs.index(spark, data_dir).weights()


def update_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a stored collection and its index, and return the changed postings."""
    feed = read_feed(spark, data_dir)
    collection = inputs.create_loaded_sync(spark, data_dir).collection
    indexed_documents = collection.read()
    index = inputs.create_stored_index(
        indexed_documents, read_analyzer(spark, data_dir)
    )
    batch = upsert_newer(collection, feed.snapshot, feed.changes)
    replaced_documents = semi_join(indexed_documents, batch.select("id"))
    return index.update(
        filter_new_or_changed(batch, replaced_documents, source_columns(INDEXED_FIELDS))
    )


def reindex_new_analyzer(
    spark: SparkSession, data_dir: str, steps: tuple[str, ...] = POSSESSIVE_FIRST_STEPS
) -> DataFrame:
    """Reindex with a different analyzer chain and return the terms whose document frequency changes."""
    documents = save_table(
        inputs.documents(spark, data_dir), new_scratch_path(spark, "documents")
    )
    analyzer = read_analyzer(spark, data_dir)
    old_index = inputs.create_stored_index(documents, analyzer).read()
    new_index = inputs.create_stored_index(documents, analyzer.with_steps(steps)).read()
    return diff_document_frequencies(old_index.dictionary, new_index.dictionary)

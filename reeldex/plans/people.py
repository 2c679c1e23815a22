"""Query plans for person documents, duplicate detection and the collaboration graph."""

from pyspark.sql import DataFrame, SparkSession

from reeldex.jobs.acceptance import SAMPLE_ACTOR
from reeldex.operators import people
from reeldex.plans import inputs
from reeldex.sinks.collection import Collection
from reeldex.sources.catalog import read_films
from reeldex.sources.tables import read_table
from reeldex.workspace import new_scratch_path


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one document per person into a new collection and return its contents."""
    documents_df = people.build_person_documents(
        read_table(spark, data_dir, "person"),
        inputs.load_document_credits(spark, data_dir),
        inputs.documents(spark, data_dir),
    )
    collection = Collection.create(
        spark, new_scratch_path(spark, "persons"), people.PERSON_DOCUMENT_SCHEMA
    )
    collection.upsert(documents_df)
    return collection.read()


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group persons with identical or near-identical names as candidates for deduplication."""
    return people.group_name_variants(read_table(spark, data_dir, "person"))


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of films linked by shared persons; each can be refreshed independently."""
    return people.find_film_components(
        read_films(spark, data_dir), inputs.load_document_credits(spark, data_dir)
    )


def collaboration_distance(
    spark: SparkSession, data_dir: str, name: str = SAMPLE_ACTOR
) -> DataFrame:
    """Compute each person's shortest-path distance, in shared films, from anyone with the given name."""
    return people.compute_collaboration_distances(
        inputs.load_document_credits(spark, data_dir), name
    )

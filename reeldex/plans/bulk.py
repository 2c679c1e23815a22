"""Plans for importing and exporting documents in the bulk format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from reeldex.jobs.intake import Intake
from reeldex.jobs.publish import open_outcome_table, publish
from reeldex.operators.validation import validate_items
from reeldex.plans import inputs
from reeldex.retry import Backoff
from reeldex.sinks.bulk_files import bulk_pairs, write_bulk_files
from reeldex.sinks.delivery import Delivery
from reeldex.sinks.receivers import DryRunReceiver
from reeldex.sources.bulk_files import read_bulk_files
from reeldex.sources.tables import read_table
from reeldex.workspace import new_scratch_path


def bulk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action line and body line for each document without writing them."""
    return bulk_pairs(inputs.documents(spark, data_dir))


def bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bulk files, then read the files back and return their contents."""
    output_dir = new_scratch_path(spark, "bulk")
    write_bulk_files(inputs.documents(spark, data_dir), output_dir)
    return read_bulk_files(spark, output_dir)


def bulk_delivery(
    spark: SparkSession, data_dir: str, delivery: Delivery | None = None
) -> DataFrame:
    """Send all documents in bulk requests and return per-document outcomes. Defaults to a dry run."""
    delivery = delivery or Delivery(DryRunReceiver(), backoff=Backoff(first_wait=0))
    outcome_table = open_outcome_table(spark, new_scratch_path(spark, "deliveries"))
    publish(inputs.documents(spark, data_dir), delivery, outcome_table)
    return outcome_table.read()


def bulk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the submitted items and return the collection with the accepted ``versions`` count per id."""
    store = Intake(spark, new_scratch_path(spark, "intake"))
    store.load(read_table(spark, data_dir, "bulk_item"))
    version_counts = store.tally().select("id", col("accepted").alias("versions"))
    return store.documents.read().join(version_counts, "id")


def strict_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each submitted item passes strict schema validation, with any rejection reason."""
    validated_items = validate_items(read_table(spark, data_dir, "bulk_item"))
    return validated_items.select(
        "item_id", "id", isnull("reason").alias("accepted"), "reason"
    ).distinct()


def refusal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted items and the rejected items per rejection reason."""
    validation_status = coalesce("reason", lit("accepted")).alias("verdict")
    return (
        strict_schema_check(spark, data_dir)
        .groupBy(validation_status)
        .agg(count("*").alias("items"), F.min("item_id").alias("first_item_id"))
    )

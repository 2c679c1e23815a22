"""Ingest documents that other producers submit as bulk items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull
from pyspark.sql.types import LongType, StructField, StructType

from reeldex.operators.ranking import latest_per_key
from reeldex.operators.validation import (
    REJECTED_ITEM_SCHEMA,
    get_accepted_documents,
    validate_items,
    get_rejected_items,
)
from reeldex.schema import COLLECTION_NAME, DOCUMENT_SCHEMA
from reeldex.sinks.collection import Collection
from reeldex.workspace import pin

_SUBMITTED_DOCUMENT_SCHEMA = StructType(
    [*DOCUMENT_SCHEMA, StructField("item_id", LongType())]
)
_RECEIPT_SCHEMA = "item_id bigint, id string, accepted boolean"


class Intake:
    """Manages three collections in one directory: ``documents``, ``dead_letters`` and ``receipts``.

    For each id, the accepted item with the highest ``item_id`` is current, regardless of arrival
    order. Receipts are written last and mark an item as processed, which makes loading idempotent.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, name: str = COLLECTION_NAME
    ) -> None:
        self.name = name
        self.documents = Collection.create(
            spark, f"{base_dir}/{name}", _SUBMITTED_DOCUMENT_SCHEMA, version=["item_id"]
        )
        self.dead_letters = Collection.create(
            spark, f"{base_dir}/dead_letters", REJECTED_ITEM_SCHEMA, key=["item_id"]
        )
        self.receipts = Collection.create(
            spark, f"{base_dir}/receipts", _RECEIPT_SCHEMA, key=["item_id"]
        )

    def load(self, items: DataFrame, step: int | None = None) -> None:
        """Validate unprocessed items and store each as a document or a dead letter."""
        new_items = items.dropDuplicates(["item_id"])
        if self.receipts.batches:
            new_items, processed = self.receipts.pair_with_stored(new_items)
            new_items = new_items.join(
                processed.select("item_id"), "item_id", "left_anti"
            )
        validated = pin(validate_items(new_items, self.name))
        self.documents.upsert(
            latest_per_key(get_accepted_documents(validated), ["id"], ["item_id"]), step
        )
        self.dead_letters.upsert(get_rejected_items(validated), step)
        self.receipts.upsert(
            validated.select("item_id", "id", isnull("reason").alias("accepted")), step
        )

    def tally(self) -> DataFrame:
        """Count the ``accepted`` and ``rejected`` items for each id referenced by a bulk action."""
        return (
            self.receipts.read()
            .dropna(subset="id")
            .groupBy("id")
            .agg(
                count_if("accepted").alias("accepted"),
                count_if(~col("accepted")).alias("rejected"),
            )
        )

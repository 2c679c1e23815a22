"""Publish documents to a search service and record the delivery outcomes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from reeldex.sinks.collection import Collection
from reeldex.sinks.delivery import OUTCOME_SCHEMA, Delivery, is_accepted
from reeldex.workspace import observed

log = logging.getLogger(__name__)


def open_outcome_table(spark: SparkSession, path: str) -> Collection:
    """Open or create the collection that stores each document's latest delivery outcome."""
    return Collection.create(spark, path, OUTCOME_SCHEMA)


def publish(documents: DataFrame, delivery: Delivery, outcome_table: Collection) -> int:
    """Send the documents once, upsert their outcomes, and return the number accepted."""
    outcomes, observation = observed(
        delivery.send(documents), accepted=count_if(is_accepted()), sent=count("*")
    )
    outcome_table.upsert(outcomes)
    accepted_count = observation.get["accepted"]
    sent_count = observation.get["sent"]
    level = logging.INFO if accepted_count == sent_count else logging.WARNING
    log.log(
        level,
        "Loaded %d of %d documents; outcomes are in %s",
        accepted_count,
        sent_count,
        outcome_table.path,
    )
    return accepted_count


def publish_incremental(
    collection: Collection, delivery: Delivery, state_path: str
) -> None:
    """Publish the documents written by any job since the last call; the first call publishes all."""
    outcome_table = open_outcome_table(collection.spark, f"{state_path}/deliveries")
    collection.hand_on(
        f"{state_path}/bookmark",
        lambda documents: publish(documents, delivery, outcome_table),
    )

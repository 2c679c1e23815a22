"""Select the latest film versions and compare document snapshots."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from reeldex.functions.defaults import array_or_empty
from reeldex.functions.digests import digest
from reeldex.operators.ranking import latest_in_place, latest_per_key
from reeldex.operators.sieve import semi_join
from reeldex.schema import DOCUMENT_FIELDS, VERSION_FIELDS


def as_versions(films: DataFrame) -> DataFrame:
    """Align film table and change feed schemas by adding a null ``change_id`` or dropping ``arrived_at``."""
    if "change_id" in films.columns:
        return films.drop("arrived_at")
    return films.withColumn("change_id", lit(None).cast("long"))


def get_latest_versions(*film_dfs: DataFrame, in_place: bool = False) -> DataFrame:
    """Return the latest row per film by ``modified``, breaking ties by the highest ``change_id``.

    Rows with a null ``modified`` are skipped. Use ``in_place`` for stored tables in which most films
    have a single version: it trades extra scans for not shuffling the table.
    """
    versions = reduce(DataFrame.unionByName, map(as_versions, film_dfs))
    select_latest = latest_in_place if in_place else latest_per_key
    return select_latest(
        versions.filter(col("modified").isNotNull()), ["id"], VERSION_FIELDS
    )


def filter_newer_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the versions whose film is absent from ``stored`` or has only an older version there."""
    stored_versions = stored.select(
        col("id").alias("_id"), struct(*VERSION_FIELDS).alias("_version")
    )
    is_superseded = (col("id") == col("_id")) & (
        struct(*VERSION_FIELDS) <= col("_version")
    )
    return versions.join(stored_versions, is_superseded, "left_anti")


def compare_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of a collection with a full outer join on ``id``.

    The ``before`` and ``after`` columns hold the whole document or null. Where both exist,
    ``differing_fields`` lists the fields that differ, in ascending order.
    """

    def pack_as_struct(documents: DataFrame, column_name: str) -> DataFrame:
        return documents.select("id", struct(*DOCUMENT_FIELDS).alias(column_name))

    field_diffs = (
        when(col("before")[field] != col("after")[field], field)
        for field in sorted(DOCUMENT_FIELDS)
    )
    joined = pack_as_struct(before, "before").join(
        pack_as_struct(after, "after"), "id", "full"
    )
    return joined.withColumn("differing_fields", array_compact(array(*field_diffs)))


def with_upsert_outcomes(
    merged: DataFrame, before: DataFrame, batch: DataFrame
) -> DataFrame:
    """Add the upsert ``outcome`` and ``changed_fields`` to each row of the merged collection.

    Only documents whose id is in the batch are compared; all others are marked ``kept``.
    """
    matched_documents = semi_join(before, batch.select("id"))
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(size("differing_fields") == 0, "unchanged")
        .otherwise("updated")
    )
    outcomes = compare_documents(matched_documents, batch).select(
        "id", outcome.alias("outcome"), "differing_fields"
    )
    return merged.join(outcomes, "id", "left").select(
        *merged.columns,
        coalesce("outcome", lit("kept")).alias("outcome"),
        array_or_empty(col("differing_fields")).alias("changed_fields"),
    )


def find_discrepancies(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Reconcile ``stored`` with ``expected``, flagging ids as ``missing``, ``stale`` or ``orphan``."""
    status = (
        when(col("before").isNull(), "missing")
        .when(col("after").isNull(), "orphan")
        .when(size("differing_fields") > 0, "stale")
    )
    # Only the names of differing fields are reported, so shuffle digests instead of the full values.
    large_fields = (
        field for field in DOCUMENT_FIELDS if field not in ("id", "imdb_rating")
    )
    digests = {field: when(isnotnull(field), digest(field)) for field in large_fields}
    comparison = compare_documents(
        stored.withColumns(digests), expected.withColumns(digests)
    )
    classified = comparison.withColumn("status", status)
    return classified.filter(col("status").isNotNull()).select(
        "id", "status", "differing_fields"
    )


def filter_new_or_changed(
    documents: DataFrame, stored: DataFrame, fields: list[str]
) -> DataFrame:
    """Return the documents that are absent from ``stored`` or differ from it in any of ``fields``."""
    stored_content = stored.select(
        col("id").alias("_id"), struct(*fields).alias("_content")
    )
    is_unchanged = (col("id") == col("_id")) & (struct(*fields) == col("_content"))
    return documents.join(stored_content, is_unchanged, "left_anti")

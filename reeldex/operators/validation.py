"""Validate submitted bulk items against the strict document schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reeldex.functions.evaluation import built_once
from reeldex.functions.strict_json import (
    as_object,
    as_string,
    has_undeclared_key,
    has_wrong_type,
    member,
    with_parsed_json,
)
from reeldex.schema import COLLECTION_NAME, DOCUMENT_SCHEMA, DOCUMENT_FIELDS

REJECTED_ITEM_SCHEMA = (
    "item_id bigint, id string, reason string, action_line string, body_line string"
)


def validate_items(
    items: DataFrame, collection_name: str = COLLECTION_NAME
) -> DataFrame:
    """Add the action's ``id``, the rejection ``reason`` and the typed ``document``.

    The reason is null for accepted items. Otherwise it is the first of these that applies:

    - ``bad_action``: the action targets a different collection or has no id
    - ``malformed``: the body is not a single JSON object
    - ``unknown_field``: the body or a nested person has an undeclared key
    - ``bad_value``: a value's JSON type does not match the schema
    """
    body, reason = col("_body"), col("reason")
    return (
        with_parsed_json(items, _action="action_line", _body="body_line")
        .withColumn("id", _get_action_id(col("_action"), collection_name))
        .withColumn("reason", built_once(_get_rejection_reason, "id", "_body"))
        .withColumn("document", when(reason.isNull(), body.try_cast(DOCUMENT_SCHEMA)))
        .drop("_action", "_body")
    )


def _get_action_id(action: Column, collection_name: str) -> Column:
    collection, action_id = (
        as_string(member(action, f"index.{key}")) for key in ("_index", "_id")
    )
    return when((collection == collection_name) & (action_id != ""), action_id)


def _get_rejection_reason(addressed_id: Column, body: Column) -> Column:
    return (
        when(addressed_id.isNull(), "bad_action")
        .when(as_object(body).isNull(), "malformed")
        .when(has_undeclared_key(body, DOCUMENT_SCHEMA), "unknown_field")
        .when(has_wrong_type(body, DOCUMENT_SCHEMA), "bad_value")
    )


def get_accepted_documents(validated_items: DataFrame) -> DataFrame:
    """Return each accepted item's document and ``item_id``, taking ``id`` from the action."""
    content_columns = (
        col("document")[field].alias(field)
        for field in DOCUMENT_FIELDS
        if field != "id"
    )
    return validated_items.filter(col("reason").isNull()).select(
        "id", *content_columns, "item_id"
    )


def get_rejected_items(validated_items: DataFrame) -> DataFrame:
    """Return the rejected items with their reason and raw lines, in ``REJECTED_ITEM_SCHEMA``."""
    rejected_items = validated_items.filter(col("reason").isNotNull())
    return rejected_items.select("item_id", "id", "reason", "action_line", "body_line")

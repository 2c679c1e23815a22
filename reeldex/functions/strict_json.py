"""Strict JSON parsing and validation using Spark's variant type.

``from_json`` drops undeclared keys, coerces numbers to strings and accepts single quotes. A variant
preserves every key and the JSON type of every value, which schema validation requires.
"""

import json
import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    is_variant_null,
    isnull,
    json_array_length,
    lit,
    map_entries,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    udf,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructType,
    VariantType,
    VariantVal,
)
from pyspark.sql.variant_utils import VariantBuilder

from reeldex.functions.evaluation import built_once

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# No schema field is nested anywhere near this deep, so deeper content only has to be valid JSON.
_MAX_PARSE_DEPTH = 100


def encode_json(value: Column) -> Column:
    """Serialize a struct to single-line JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def with_parsed_json(df: DataFrame, /, **source_columns: str) -> DataFrame:
    """Parse each source column into a named variant column; null unless it is exactly one JSON value.

    Spark's parser also rejects some valid JSON: duplicate keys, and very long strings and numbers.
    Only rejected values fall back to a Python parser, which keeps the last value of a duplicate key.
    """
    fallback_udf = udf(_parse_without_limits, VariantType(), useArrow=True)
    parsed_df = df.withColumns(
        {
            name: built_once(_parse_in_spark, text)
            for name, text in source_columns.items()
        }
    )
    return parsed_df.withColumns(
        {
            name: coalesce(name, fallback_udf(when(isnull(name), col(text))))
            for name, text in source_columns.items()
        }
    )


class _WideVariantBuilder(VariantBuilder):
    """Variant builder that supports the format's four-byte offsets; the base class is limited to three."""

    def _get_integer_size(self, value: int) -> int:
        return max(1, -(-value.bit_length() // 8))


def _parse_without_limits(text: str | None) -> VariantVal | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= 18 else float(digits)

    def truncate_depth(value: Any, depth: int) -> Any:
        if isinstance(value, dict):
            return {
                key: truncate_depth(child, depth - 1)
                for key, child in value.items()
                if depth
            }
        return (
            [truncate_depth(child, depth - 1) for child in value if depth]
            if isinstance(value, list)
            else value
        )

    if text is None:
        return None
    try:
        parsed = json.loads(
            text, parse_int=parse_integer, parse_constant=reject_constant
        )
    except (ValueError, RecursionError):
        return None
    normalized = (
        json.dumps(truncate_depth(parsed, _MAX_PARSE_DEPTH), ensure_ascii=False)
        .encode(errors="replace")
        .decode()
    )
    return VariantVal(*_WideVariantBuilder(size_limit=sys.maxsize).build(normalized))


def _parse_in_spark(text: Column) -> Column:
    """Parse a string into a variant, or return null unless Spark reads it as exactly one JSON value.

    The parser stops after the first value and ignores trailing content. No trailing content is
    valid in both an array and an object, so the input is parsed wrapped in each.
    """
    array_length = json_array_length(concat(lit("["), text, lit("]")))
    wrapped_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(array_length == 1, member(wrapped_object, "value"))


def member(value: Column, path: str) -> Column:
    """Return the variant at a dotted key path, or null if the path does not exist."""
    return try_variant_get(value, f"$.{path}", "variant")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of variants; null for any other JSON type."""
    return value.try_cast("map<string,variant>")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants; null for any other JSON type."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Cast a JSON string to a Spark string; null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_plain_decimal(text: Column) -> Column:
    """Check whether a string is ASCII digits with an optional minus sign and fractional part."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def has_undeclared_key(value: Column, declared: DataType) -> Column:
    """Check whether any object declared as a struct has a key that is not in the schema."""
    if isinstance(declared, ArrayType) and isinstance(declared.elementType, StructType):
        has_extra_key = exists(
            as_array(value),
            lambda element: has_undeclared_key(element, declared.elementType),
        )
    elif isinstance(declared, StructType):
        has_extra_key = exists(
            map_entries(as_object(value)),
            lambda entry: _check_entry(
                entry, declared, has_undeclared_key, undeclared=True
            ),
        )
    else:
        return lit(False)
    return coalesce(has_extra_key, lit(False))


def has_wrong_type(value: Column, declared: DataType) -> Column:
    """Check whether a value at any depth does not match its declared JSON type.

    JSON nulls and missing keys are allowed, and a number may be given as a quoted plain decimal.
    """
    if isinstance(declared, StructType):
        is_mismatch = exists(
            map_entries(as_object(value)),
            lambda entry: _check_entry(
                entry, declared, has_wrong_type, undeclared=False
            ),
        )
    elif isinstance(declared, ArrayType):
        is_mismatch = exists(
            as_array(value),
            lambda element: has_wrong_type(element, declared.elementType),
        )
    elif isinstance(declared, DoubleType):
        is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        is_mismatch = ~(is_number | is_plain_decimal(as_string(value)))
    elif isinstance(declared, StringType):
        is_mismatch = schema_of_variant(value) != "STRING"
    else:
        raise TypeError(f"No JSON type stands for {declared.simpleString()}")
    return (
        value.isNotNull() & ~is_variant_null(value) & coalesce(is_mismatch, lit(True))
    )


def _check_entry(
    entry: Column,
    declared: StructType,
    check: Callable[[Column, DataType], Column],
    undeclared: bool,
) -> Column:
    """Apply ``check`` to one key-value entry of an object, using the type declared for that key."""
    names_by_type: dict[DataType, list[str]] = {}
    for field in declared:
        names_by_type.setdefault(field.dataType, []).append(field.name)
    check_results = (
        when(entry["key"].isin(names), check(entry["value"], data_type))
        for data_type, names in names_by_type.items()
    )
    return coalesce(*check_results, lit(undeclared))

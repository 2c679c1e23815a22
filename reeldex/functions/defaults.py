"""Default values for missing data, so that document fields are never null."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, when


def number_or_zero(value: Column) -> Column:
    """Cast a number or numeric string to double, returning 0.0 for null or non-numeric values."""
    return coalesce(value.try_cast("double"), lit(0.0))


def text_or_default(value: Column, default: str) -> Column:
    """Replace a null or empty string with ``default``. Whitespace-only strings are kept as is."""
    return when(value != "", value).otherwise(default)


def array_or_empty(values: Column) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(values, array())

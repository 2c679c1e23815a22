"""Compact binary id encoding for large shuffles, since the shuffle codec cannot compress hex strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    overlay,
    replace,
    substr,
    unhex,
    when,
)

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
_DASH_POSITIONS = (9, 14, 19, 24)


def packed_id(text: Column) -> Column:
    """Encode a lowercase UUID as 16 bytes. Other ids are prefixed with zero bytes so they are always longer."""
    padded_id = concat(lit(bytes(_UUID_BYTES + 1)), text.cast("string").cast("binary"))
    return when(text.rlike(_UUID_PATTERN), unhex(replace(text, lit("-")))).otherwise(
        padded_id
    )


def unpacked_id(packed: Column) -> Column:
    """Decode the output of ``packed_id`` back to the original id."""
    uuid = lower(F.hex(packed)).cast("binary")
    for pos in _DASH_POSITIONS:
        uuid = overlay(uuid, lit(b"-"), pos, 0)
    unpadded_id = substr(packed, lit(_UUID_BYTES + 2))
    return (
        when(length(packed) == _UUID_BYTES, uuid).otherwise(unpadded_id).cast("string")
    )

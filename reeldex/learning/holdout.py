"""Holdout split and text features shared by the film models."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, concat_ws, substring

from reeldex.functions.analyzer import lowercase_tokens
from reeldex.schema import PROSE_FIELDS

# Ids are random UUIDs, so splitting on the last hex digit gives a deterministic holdout of about 20%.
HOLDOUT_SUFFIXES = ["0", "1", "2"]


def is_held_out() -> Column:
    """Check whether a labeled document is excluded from training and reserved for evaluation."""
    return substring("id", -1, 1).isin(HOLDOUT_SUFFIXES)


def distinct_words() -> Column:
    """Return the distinct lowercase tokens of a document's title and description."""
    return array_distinct(lowercase_tokens(concat_ws(" ", *PROSE_FIELDS)))

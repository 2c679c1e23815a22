"""Document keys, and helpers for passing input columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, xxhash64

DOC_KEY = ["doc", "variant"]
_NULL_ID_SENTINEL = 2**63 - 1


class AliasedFrame:
    """A DataFrame whose input columns are aliased by position to avoid collisions with working columns."""

    def __init__(self, df: DataFrame, /, **working_cols: Column):
        self._names = df.columns
        self._neutral = [f"_{i}" for i in range(len(self._names))]
        self.rows = df.select(*working_cols.values(), "*").toDF(
            *working_cols, *self._neutral
        )

    def original(self, name: str) -> Column:
        """Return the aliased column in ``rows`` for an input column name (case-insensitive)."""
        return col(
            self._neutral[
                [col_name.lower() for col_name in self._names].index(name.lower())
            ]
        )

    def restore(self, rows: DataFrame, /, **results: Column) -> DataFrame:
        """Restore the input columns and append the results. A result replaces a column of the same name."""
        result_cols = {
            name.lower(): value.alias(name) for name, value in results.items()
        }
        restored_cols = [
            result_cols.pop(name.lower(), col(alias).alias(name))
            for name, alias in zip(self._names, self._neutral)
        ]
        return rows.select(*restored_cols, *result_cols.values())


class Corpus(AliasedFrame):
    """Documents keyed by ``(doc, variant)``: the integer id and a hash of the text.

    Null text is treated as empty, and null ids sort last. Rows with the same id but different text
    are distinct documents, ordered by the text hash.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str):
        super().__init__(
            docs,
            doc=coalesce(col(id_col).cast("long"), lit(_NULL_ID_SENTINEL)),
            variant=xxhash64(text_or_empty(col(text_col))),
        )
        self.text = text_or_empty(self.original(text_col))
        self.texts = self.rows.select(*DOC_KEY, self.text.alias("text"))


def text_or_empty(text: Column) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def id_from_key(key_col: str) -> Column:
    """Extract the original document id from a key struct column, mapping the sentinel back to null."""
    return nullif(col(key_col)["doc"], lit(_NULL_ID_SENTINEL))

"""Reader for the bulk files written by ``sinks.bulk_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    length,
    lit,
    substr,
    substring_index,
    when,
)

from reeldex.schema import DOCUMENT_SCHEMA

# Documents have no "index" field, so only action lines can start with this prefix.
_ACTION_START = '{"index":'
_ACTION_SCHEMA = "index struct<_index:string,_id:string>"


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each action/document pair as a row of ``index_name``, ``action_id`` and document fields.

    Records are delimited by the action prefix instead of by every newline, so a large file can
    be split across tasks without separating an action from its document.
    """
    records = spark.read.text(path, lineSep=f"\n{_ACTION_START}")
    first_line = substring_index("value", "\n", 1)
    # Restore the prefix, which the separator strips from every action except the first in a file.
    action_line = when(first_line.startswith(_ACTION_START), first_line).otherwise(
        concat(lit(_ACTION_START), first_line)
    )
    parsed = records.select(
        from_json(action_line, _ACTION_SCHEMA)["index"].alias("action"),
        from_json(substr("value", length(first_line) + 2), DOCUMENT_SCHEMA).alias(
            "body"
        ),
    )
    return parsed.select(
        col("action._index").alias("index_name"),
        col("action._id").alias("action_id"),
        "body.*",
    )

"""Schemas and readers for the input tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reeldex.functions.analyzer import Analyzer
from reeldex.workspace import resolve_hadoop_path

_FILM_COLUMNS = (
    "id string, title string, description string, rating double, type string, "
    "created timestamp, modified timestamp"
)

SCHEMAS = {
    "film_work": _FILM_COLUMNS,
    "genre": "id string, name string",
    "genre_film_work": "film_work_id string, genre_id string",
    "person": "id string, full_name string",
    "person_film_work": "film_work_id string, person_id string, role string",
    "film_change": f"change_id bigint, arrived_at timestamp, {_FILM_COLUMNS}",
    "catalog_edit": (
        "edit_id bigint, arrived_at timestamp, edit_kind string, film_work_id string, "
        "person_id string, genre_id string, role string, new_name string"
    ),
    "film_extract": (
        "row_id bigint, id string, title string, description string, rating string, type string, "
        "created timestamp, modified timestamp, genres array<string>, persons string"
    ),
    "bulk_item": "item_id bigint, arrived_at timestamp, action_line string, body_line string",
    "search_request": (
        "request_id bigint, kind string, query_text string, field_name string, "
        "field_names array<string>, clauses array<struct<field_name:string,query_text:string>>, "
        "page_size int"
    ),
    "search_click": "click_id bigint, clicked_at timestamp, query_text string, film_work_id string",
    "sync_state": "job_name string, last_modified string",
    "stop_word": "word string, lang string",
}

# Matches a Parquet schema line that declares an ID column with a non-string physical type.
_NON_STRING_ID_PATTERN = re.compile(
    r"^  \w+ (?!binary )\S+ (film_work_|genre_|person_)?id\b", re.MULTILINE
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its declared schema.

    Numeric IDs are cast to strings.
    """
    location = f"{data_dir}/{table_name}.parquet"
    if _NON_STRING_ID_PATTERN.search(_read_footer_schema(spark, location)):
        return cast_to_schema(spark.read.parquet(location), table_name)
    return spark.read.schema(SCHEMAS[table_name]).parquet(location)


def cast_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select a table's declared columns and cast them to its schema, which converts IDs to strings."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return df.select(
        *(
            col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        )
    )


def read_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Build the default analyzer with the full stop word lists from the ``stop_word`` table.

    The lists are configuration: they are embedded in query plans and stored with every index.
    """
    table = read_table(spark, data_dir, "stop_word")
    rows = table.filter(table.lang.isin("english", "russian")).collect()

    def get_stop_words(language: str) -> tuple[str, ...]:
        return tuple(sorted({row.word for row in rows if row.lang == language}))

    return Analyzer(get_stop_words("english"), get_stop_words("russian"))


def _read_footer_schema(spark: SparkSession, location: str) -> str:
    """Read the schema from the footer of a table's first file, avoiding a Spark schema inference job."""
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        files = file_system.listFiles(path, True)
        reader_class = "org.apache.parquet.hadoop.ParquetFileReader"
        while files.hasNext():
            file = files.next().getPath()
            if str(file).endswith(".parquet") and "/_temporary/" not in str(file):
                footer = getattr(spark._jvm, reader_class).readFooter(
                    file_system.getConf(), file
                )
                return footer.getFileMetaData().getSchema().toString()
    return ""

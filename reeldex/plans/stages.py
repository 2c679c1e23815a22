"""Intermediate stages of the load pipeline, for tracing how a source row is transformed or why it is dropped."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
)

from reeldex.functions.defaults import array_or_empty
from reeldex.functions.persons import is_complete
from reeldex.functions.strict_json import encode_json
from reeldex.functions.times import timestamp_literal, utc_iso
from reeldex.operators import documents
from reeldex.operators.cursors import add_change_position, parse_cursors
from reeldex.operators.extract import parse_extract
from reeldex.operators.ranking import top_n_overall
from reeldex.plans import inputs
from reeldex.schema import DOCUMENT_FIELDS, NAME_FIELDS, PERSON_FIELDS, PROSE_FIELDS
from reeldex.search.requests import DEFAULT_PAGE_SIZE
from reeldex.sources.catalog import (
    CATALOG_TABLES,
    changed_since,
    read_catalog,
    read_films,
)
from reeldex.sources.tables import read_table


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and null count for each column of the five source tables."""
    profiles = (
        _profile_table(read_table(spark, data_dir, name), name)
        for name in CATALOG_TABLES
    )
    return reduce(DataFrame.union, profiles)


def profile_new_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a collection, then return the data type, row count and null count for each column."""
    return _profile_table(
        inputs.create_loaded_sync(spark, data_dir).collection.read(), "movies"
    )


def source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all film, genre and person ids in the string form used in documents."""
    id_dfs = (
        read_table(spark, data_dir, name).select(lit(name).alias("table_name"), "id")
        for name in ("film_work", "genre", "person")
    )
    return reduce(DataFrame.union, id_dfs)


def film_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the film table columns used by the load."""
    return read_table(spark, data_dir, "film_work")


def changed_film_rows(
    spark: SparkSession, data_dir: str, cursor: datetime = inputs.DEFAULT_CURSOR
) -> DataFrame:
    """Return the film rows modified after ``cursor``."""
    return changed_since(film_rows(spark, data_dir), cursor)


def high_water_mark(
    spark: SparkSession, data_dir: str, cursor: datetime = inputs.DEFAULT_CURSOR
) -> DataFrame:
    """Return the number of films modified after ``cursor`` and the resulting high-water mark."""
    next_cursor = greatest(F.max("modified"), timestamp_literal(cursor))
    changed_df = changed_film_rows(spark, data_dir, cursor)
    return changed_df.agg(count("*").alias("films"), next_cursor.alias("high_water"))


def films_in_change_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the films of a full load by modification time, oldest first."""
    return add_change_position(read_films(spark, data_dir).select("id", "modified"))


def saved_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each job's saved cursor and flag whether any film was modified after it."""
    max_modified = read_films(spark, data_dir).agg(F.max("modified")).scalar()
    return parse_cursors(read_table(spark, data_dir, "sync_state")).select(
        "job_name",
        "valid",
        utc_iso(col("cursor")).alias("cursor_iso"),
        coalesce(max_modified > col("cursor"), lit(False)).alias("behind"),
    )


def film_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each film, the ISO 8601 cursor that resumes a sync immediately after it."""
    return read_films(spark, data_dir).select(
        "id", utc_iso(col("modified")).alias("cursor_iso")
    )


def films_with_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their genre links."""
    return _load_films_with_links(spark, data_dir, "genre_film_work")


def films_with_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their credits."""
    return _load_films_with_links(spark, data_dir, "person_film_work")


def named_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join genre links to genre names; orphaned links get a null name."""
    catalog = read_catalog(spark, data_dir)
    return documents.join_genre_names(
        catalog.genre_film_work, catalog.genre, how="left"
    )


def named_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join credits to person names; orphaned credits get a null name."""
    catalog = read_catalog(spark, data_dir)
    return documents.join_person_names(
        catalog.person_film_work, catalog.person, how="left"
    )


def credits_as_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each credit to the (id, name, role) struct that is aggregated per film."""
    return named_credits(spark, data_dir).select(
        "id", documents.build_person_struct().alias("person")
    )


def genres_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct genre names for each film id linked to a genre."""
    catalog = read_catalog(spark, data_dir)
    return documents.collect_genres_per_film(catalog.genre_film_work, catalog.genre)


def persons_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct credited persons for each film id linked to a person."""
    catalog = read_catalog(spark, data_dir)
    return documents.collect_persons_per_film(catalog.person_film_work, catalog.person)


def gathered_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film row denormalized with its ``genres`` and ``persons`` arrays."""
    return documents.denormalize_films(read_catalog(spark, data_dir))


def complete_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's persons, excluding entries with a missing id, name or role."""
    filtered_persons = F.filter("persons", is_complete).alias("persons")
    return gathered_films(spark, data_dir).select("id", filtered_persons)


def persons_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's directors, actors and writers."""
    return inputs.documents(spark, data_dir).select("id", *PERSON_FIELDS)


def names_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's arrays of director, actor and writer names."""
    return inputs.documents(spark, data_dir).select("id", *NAME_FIELDS)


def ratings_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's rating before and after applying the default."""
    return documents.fill_defaults(film_rows(spark, data_dir)).select(
        "id", "rating", "imdb_rating"
    )


def texts_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's title and description with defaults applied."""
    return documents.fill_defaults(film_rows(spark, data_dir)).select(
        "id", *PROSE_FIELDS
    )


def extracted_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres of each raw extract row, replacing null with an empty array."""
    genres = array_or_empty(col("genres")).alias("genres")
    return read_table(spark, data_dir, "film_extract").select("row_id", genres)


def extracted_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the extract's JSON person arrays into one row per element, with its parsed id, name and role."""
    parsed_df = parse_extract(read_table(spark, data_dir, "film_extract"))
    exploded_df = parsed_df.select(
        "row_id", posexplode("persons").alias("place", "person")
    )
    return exploded_df.select(
        "row_id", (col("place") + 1).alias("position"), "person.*"
    )


def documents_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each document as a single line of JSON."""
    body = encode_json(struct(*DOCUMENT_FIELDS)).alias("body")
    return inputs.documents(spark, data_dir).select("id", body)


def first_page_by_title(
    spark: SparkSession, data_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first page of documents sorted by raw (unanalyzed) title."""
    titles_df = inputs.load_base_documents(spark, data_dir).select("id", "title")
    return top_n_overall(titles_df, ["title", "id"], page_size)


def _load_films_with_links(
    spark: SparkSession, data_dir: str, link_table: str
) -> DataFrame:
    return documents.join_film_links(
        film_rows(spark, data_dir), read_table(spark, data_dir, link_table)
    )


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    column_stats = (
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
        )
        for column, data_type in df.dtypes
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

"""Data quality reports for documents and the link tables they are built from."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    exists,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from reeldex.schema import DEFAULT_TITLE, NAME_FIELDS, PERSON_FIELDS, ROLE_FIELDS
from reeldex.sources.catalog import Catalog

PLACEHOLDER = "N/A"
LINK_STATUSES = ["null_id", "missing_film", "missing_target", "ok"]


def _any_contains_placeholder(texts: Column) -> Column:
    return exists(texts, lambda text: text.contains(PLACEHOLDER))


def has_placeholder() -> Column:
    """Check whether any text field of a document, including ids, contains the placeholder."""
    person_ids = (f"{field}.id" for field in PERSON_FIELDS)
    return _any_contains_placeholder(
        concat(array("id", "title", "description"), "genres", *NAME_FIELDS, *person_ids)
    )


def get_audit_rules() -> dict[str, Column]:
    """Return the standard rules that flag documents for editorial review, keyed by name."""
    rating = col("imdb_rating")
    return {
        "placeholder_title": col("title").contains(PLACEHOLDER),
        "placeholder_description": col("description").contains(PLACEHOLDER),
        "placeholder_genre": _any_contains_placeholder(col("genres")),
        "placeholder_person": _any_contains_placeholder(concat(*NAME_FIELDS)),
        "untitled": col("title") == DEFAULT_TITLE,
        "no_description": col("description") == "",
        "zero_rating": rating == 0,
        "bad_rating": ~rating.between(0, 10),
        "no_genre": size("genres") == 0,
        **{f"no_{role}": size(field) == 0 for role, field in ROLE_FIELDS.items()},
    }


def count_by_rule(documents: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the ``documents`` matching each rule in a single pass, with the smallest matching id as an example."""
    rule_stats = (
        struct(
            lit(name).alias("rule_name"),
            count_if(condition).alias("documents"),
            F.min(when(condition, col("id"))).alias("example_id"),
        )
        for name, condition in rules.items()
    )
    return documents.agg(array(*rule_stats).alias("findings")).select(
        inline("findings")
    )


def audit_links(catalog: Catalog) -> DataFrame:
    """Count the total and distinct rows of both link tables for each status in ``LINK_STATUSES``."""
    films = catalog.film_work
    genre_link_counts = _count_links_by_status(
        catalog.genre_film_work, films, catalog.genre, "genre_id"
    )
    person_link_counts = _count_links_by_status(
        catalog.person_film_work, films, catalog.person, "person_id"
    )
    return genre_link_counts.select(
        lit("genre_film_work").alias("link_table"), "*"
    ).union(person_link_counts.select(lit("person_film_work"), "*"))


def _count_links_by_status(
    links: DataFrame, films: DataFrame, targets: DataFrame, target_id_col: str
) -> DataFrame:
    def select_keys_with_flag(df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        return df.select(col("id").alias(key_col), lit(True).alias(flag_col))

    status = (
        when(col("film_work_id").isNull() | col(target_id_col).isNull(), "null_id")
        .when(col("has_film").isNull(), "missing_film")
        .when(col("has_target").isNull(), "missing_target")
        .otherwise("ok")
    )
    flagged_links = (
        links.groupBy(*links.columns)
        .agg(count("*").alias("copies"))
        .join(
            select_keys_with_flag(films, "film_work_id", "has_film"),
            "film_work_id",
            "left",
        )
        .join(
            select_keys_with_flag(targets, target_id_col, "has_target"),
            target_id_col,
            "left",
        )
    )
    status_counts = (
        struct(
            lit(name).alias("finding"),
            zeroifnull(F.sum(when(status == name, col("copies")))).alias("link_rows"),
            count_if(status == name).alias("distinct_rows"),
        )
        for name in LINK_STATUSES
    )
    return flagged_links.agg(array(*status_counts).alias("counts")).select(
        inline("counts")
    )

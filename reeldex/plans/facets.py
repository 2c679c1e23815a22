"""Plans for aggregating the whole collection by genre and by person."""

from pyspark.sql import DataFrame, SparkSession

from reeldex.operators.facets import (
    get_top_rated_by_genre,
    facet,
    compute_facets_by_group,
    explode_keyword_values,
)
from reeldex.operators.sketches import estimate_people_per_genre
from reeldex.plans import inputs


def genre_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents per genre, for the hundred largest genres."""
    return facet(inputs.genres(spark, data_dir), "genre")


def terms_facet(spark: SparkSession, data_dir: str, field: str = "genres") -> DataFrame:
    """Return the 100 most frequent values of a document array field in the ``key`` column."""
    return facet(
        explode_keyword_values(inputs.documents(spark, data_dir), field, "key"), "key"
    )


def people_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most credited people per role (director, actor and writer)."""
    return compute_facets_by_group(
        inputs.load_document_credits(spark, data_dir), "role", ["person_id", "name"]
    )


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated films per genre, along with the genre's mean rating."""
    return get_top_rated_by_genre(
        inputs.load_base_documents(spark, data_dir), inputs.genres(spark, data_dir)
    )


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct directors, actors and writers per genre."""
    return estimate_people_per_genre(
        inputs.genres(spark, data_dir), inputs.load_document_credits(spark, data_dir)
    )

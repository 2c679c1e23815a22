"""Facets and other aggregations over document field values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
)

from reeldex.operators.ranking import top_n_overall, top_n_per_group
from reeldex.workspace import pin

FACET_SIZE = 100


def explode_keyword_values(
    documents: DataFrame, field: str, output_column: str
) -> DataFrame:
    """Explode the distinct non-null values of an array field into rows of ``id`` and ``output_column``."""
    return documents.select(
        "id", explode(array_distinct(array_compact(field))).alias(output_column)
    )


def facet(df: DataFrame, column: str, size: int = FACET_SIZE) -> DataFrame:
    """Return the most frequent values with ``doc_count`` and ``rank``; each input row counts as one document."""
    buckets = df.groupBy(column).agg(count("*").alias("doc_count"))
    return top_n_overall(buckets, [desc("doc_count"), column], size)


def compute_facets_by_group(
    df: DataFrame, group_column: str, columns: Sequence[str], size: int = FACET_SIZE
) -> DataFrame:
    """Compute a separate facet for each group, such as a role or a search query."""
    buckets = df.groupBy(group_column, *columns).agg(count("*").alias("doc_count"))
    return top_n_per_group(buckets, [group_column], [desc("doc_count"), *columns], size)


def is_rated() -> Column:
    """Check that a document's rating is in (0, 10]; 0 is the default for a missing rating."""
    return (col("imdb_rating") > 0) & (col("imdb_rating") <= 10)


def get_top_rated_by_genre(
    documents: DataFrame, genres: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top-rated documents per genre, with the genre's ``rated_films`` and ``mean_rating``."""
    rated = pin(
        genres.join(
            documents.filter(is_rated()).select("id", "title", "imdb_rating"), "id"
        )
    )
    genre_stats = rated.groupBy("genre").agg(
        count("*").alias("rated_films"), avg("imdb_rating").alias("mean_rating")
    )
    top_rated = top_n_per_group(rated, ["genre"], [desc("imdb_rating"), "id"], size)
    return top_rated.select("genre", "id", "rank", "title", "imdb_rating").join(
        genre_stats, "genre"
    )

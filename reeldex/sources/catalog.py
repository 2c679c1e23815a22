"""The relational catalog: the film table, two dimension tables and two bridge tables."""

from collections.abc import Callable
from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeldex.functions.times import timestamp_literal
from reeldex.sources.tables import read_table


@dataclass(frozen=True)
class Catalog:
    """The five source tables used to build documents."""

    film_work: DataFrame
    genre: DataFrame
    genre_film_work: DataFrame
    person: DataFrame
    person_film_work: DataFrame

    def with_films(self, films: DataFrame) -> "Catalog":
        """Return a copy of the catalog with ``film_work`` replaced by ``films``."""
        return replace(self, film_work=films)

    def changed_since(self, cursor: datetime | None) -> "Catalog":
        """Return a copy of the catalog with only the films modified after the cursor."""
        return self.with_films(changed_since(self.film_work, cursor))


CATALOG_TABLES = [field.name for field in fields(Catalog)]

# A source polled by the sync job. Takes a cursor (None for a full load) and returns the catalog
# with one row per film changed since that cursor.
Source = Callable[[datetime | None], Catalog]


def changed_since(films: DataFrame, cursor: datetime | None) -> DataFrame:
    """Return rows modified strictly after the cursor. Rows with a null ``modified`` are always excluded."""
    modified = col("modified")
    return films.filter(
        modified > timestamp_literal(cursor) if cursor else modified.isNotNull()
    )


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read all five catalog tables from Parquet without filtering."""
    return Catalog(*(read_table(spark, data_dir, name) for name in CATALOG_TABLES))


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the films for a full load, excluding rows with a null ``modified``."""
    return changed_since(read_table(spark, data_dir, "film_work"), None)

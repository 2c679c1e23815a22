"""Denormalize five relational tables into one nested document per film.

Genres and credits are each aggregated to one row per film before they are joined to films, which
avoids a genres-by-credits fan-out. Partial aggregation deduplicates repeated links. Skew from a
person with a large share of the credits is left to AQE skew join handling: that join reads both
sides directly from a shuffle and is followed by an aggregation by film. Film and person ids are
packed for those shuffles.
"""

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    size,
    sort_array,
    transform,
)

from reeldex.functions.defaults import array_or_empty, number_or_zero, text_or_default
from reeldex.functions.evaluation import built_once
from reeldex.functions.ids import packed_id, unpacked_id
from reeldex.functions.persons import credited_person, persons_in_role, skip_reason
from reeldex.operators.sieve import prefilter_for_join, semi_join
from reeldex.operators.versions import as_versions
from reeldex.schema import (
    DEFAULT_TITLE,
    DOCUMENT_FIELDS,
    PERSON_FIELDS,
    ROLE_FIELDS,
    ROLES,
    VERSION_FIELDS,
)
from reeldex.sources.catalog import Catalog
from reeldex.workspace import (
    broadcast_if_small,
    materialize_with_metrics,
    materialize_for_join,
    size_in_bytes,
)


def join_film_links(films: DataFrame, links: DataFrame) -> DataFrame:
    """Left join each film ``id`` to its links, with nulls for films that have none.

    Uses a semi join plus an anti join because Spark cannot split a skewed key on the right side of a left join.
    """
    film_ids = films.select("id")
    links = links.withColumnRenamed("film_work_id", "id")
    unlinked_films = film_ids.join(links.select("id").distinct(), "id", "left_anti")
    return links.join(film_ids, "id", "left_semi").unionByName(
        unlinked_films, allowMissingColumns=True
    )


def join_genre_names(
    links: DataFrame, genres: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the ``genre`` name to genre links, keyed by film ``id``; a ``left`` join keeps orphaned links."""
    genre_names = genres.select(col("id").alias("genre_id"), col("name").alias("genre"))
    return links.join(genre_names, "genre_id", how).select(
        col("film_work_id").alias("id"), "genre_id", "genre"
    )


def join_person_names(
    credits: DataFrame, persons: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the person's ``name`` to credits, keyed by film ``id``; a ``left`` join keeps orphaned credits."""
    person_names = persons.select(
        col("id").alias("person_id"), col("full_name").alias("name")
    )
    return credits.join(person_names, "person_id", how).select(
        col("film_work_id").alias("id"), "person_id", "name", "role"
    )


def build_person_struct() -> Column:
    """Build a person struct from the columns returned by ``join_person_names``."""
    return built_once(credited_person, "person_id", "name", "role")


def collect_genres_per_film(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Collect the distinct genre names of each linked film into a sorted array."""
    sorted_names = sort_array(collect_set("genre"))
    return (
        join_genre_names(links, genres)
        .filter(isnotnull("id"))
        .groupBy("id")
        .agg(sorted_names.alias("genres"))
    )


def collect_persons_per_film(credits: DataFrame, persons: DataFrame) -> DataFrame:
    """Collect each film's distinct credits for existing persons, sorted by person id and then role."""
    return _collect_persons_by_packed_id(credits, persons).withColumn(
        "id", built_once(unpacked_id, "id")
    )


def _collect_persons_by_packed_id(credits: DataFrame, persons: DataFrame) -> DataFrame:
    joined = join_person_names(
        _pack_join_keys(credits, "film_work_id", "person_id"),
        _pack_join_keys(persons, "id"),
    )
    persons_per_film = joined.groupBy("id").agg(
        collect_set(build_person_struct()).alias("persons")
    )
    return persons_per_film.withColumn(
        "persons", built_once(_unpack_and_sort_persons, "persons")
    )


def _pack_ids(df: DataFrame, *id_columns: str) -> DataFrame:
    return df.withColumns({name: built_once(packed_id, name) for name in id_columns})


def _pack_join_keys(df: DataFrame, *id_columns: str) -> DataFrame:
    """Drop rows with a null in any of the id columns, then pack those columns.

    The packed columns are made non-nullable. Otherwise a join would pack every id again for its null check.
    """
    packed_columns = {
        name: coalesce(built_once(packed_id, name), lit(b"")) for name in id_columns
    }
    return df.dropna(subset=id_columns).withColumns(packed_columns)


def _unpack_and_sort_persons(persons: Column) -> Column:
    return sort_array(
        transform(
            persons, lambda person: person.withField("id", unpacked_id(person["id"]))
        )
    )


def denormalize_films(catalog: Catalog) -> DataFrame:
    """Add ``genres`` and ``persons`` arrays to every film row, leaving its other columns unchanged."""
    genres = collect_genres_per_film(
        _pack_join_keys(catalog.genre_film_work, "film_work_id"), catalog.genre
    )
    persons = _collect_persons_by_packed_id(catalog.person_film_work, catalog.person)
    joined = (
        _pack_ids(catalog.film_work, "id")
        .join(genres, "id", "left")
        .join(persons, "id", "left")
    )
    joined = joined.withColumn("id", built_once(unpacked_id, "id"))
    return joined.withColumns(
        {name: array_or_empty(col(name)) for name in ("genres", "persons")}
    )


def fill_defaults(films: DataFrame) -> DataFrame:
    """Set ``title``, ``description`` and ``imdb_rating``, using document defaults for missing values."""
    return films.withColumns(
        {
            "title": text_or_default(col("title"), DEFAULT_TITLE),
            "description": text_or_default(col("description"), ""),
            "imdb_rating": number_or_zero(col("rating")),
        }
    )


def to_documents(denormalized: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Convert denormalized film rows to the document schema, followed by any extra columns."""
    name_columns = {f"{field}_names": col(f"{field}.name") for field in PERSON_FIELDS}
    documents = (
        fill_defaults(denormalized)
        .withColumns(_build_role_arrays())
        .withColumns(name_columns)
    )
    return documents.select(*DOCUMENT_FIELDS, *extra_columns)


@cache
def _build_role_arrays() -> dict[str, Column]:
    return {
        field: persons_in_role(col("persons"), role)
        for role, field in ROLE_FIELDS.items()
    }


def skipped_persons() -> Column:
    """Return an extra column for ``to_documents`` that counts the persons not in any role array."""
    included_count = sum(size(field) for field in PERSON_FIELDS)
    return (size("persons") - included_count).alias("skipped_persons")


def build_documents(catalog: Catalog, *extra_columns: str | Column) -> DataFrame:
    """Build one document per film row in the catalog, including the row's version columns."""
    versioned_catalog = catalog.with_films(as_versions(catalog.film_work))
    return to_documents(
        denormalize_films(versioned_catalog), *VERSION_FIELDS, *extra_columns
    )


def prune_catalog_to_films(
    catalog: Catalog, all_persons: bool = False
) -> Catalog | None:
    """Filter links and persons to those of the catalog's films; return None if there are no films.

    When an incremental run selects only a few films, the large tables are scanned but never
    shuffled. The film rows are materialized, so a source that keeps changing is read only once.
    Set ``all_persons`` if credits will be added later.
    """
    films, metrics = materialize_with_metrics(
        catalog.film_work, size=size_in_bytes("id")
    )
    if not metrics["size"]:
        return None
    film_ids = broadcast_if_small(
        films.select(col("id").alias("film_work_id")), metrics["size"]
    )
    pruned_catalog = replace(
        catalog,
        film_work=films,
        genre_film_work=semi_join(catalog.genre_film_work, film_ids),
        person_film_work=materialize_for_join(
            semi_join(catalog.person_film_work, film_ids)
        ),
    )
    return pruned_catalog if all_persons else prune_uncredited_persons(pruned_catalog)


def prune_uncredited_persons(catalog: Catalog) -> Catalog:
    """Prefilter persons so that most of those without a credit in the catalog are not shuffled."""
    credited_ids = catalog.person_film_work.select(col("person_id").alias("id"))
    return replace(catalog, person=prefilter_for_join(catalog.person, credited_ids))


def get_document_genres(
    films: DataFrame, links: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return the genres included in documents, as distinct ``id, genre`` rows."""
    film_genres = join_genre_names(links, genres).filter(col("genre").isNotNull())
    return (
        film_genres.select("id", "genre")
        .distinct()
        .join(films.select("id"), "id", "left_semi")
    )


def get_document_credits(
    films: DataFrame, credits: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return the credits included in documents, as distinct ``id, person_id, name, role`` rows."""
    named_credits = join_person_names(
        credits.filter(col("role").isin(ROLES)).distinct(), persons
    )
    return named_credits.filter(col("name").isNotNull()).join(
        films.select("id"), "id", "left_semi"
    )


def get_rejected_credits(
    films: DataFrame, credits: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return the distinct credits of existing films and persons that documents omit, with a ``reason``."""
    classified = join_person_names(credits, persons).withColumn(
        "reason", skip_reason(build_person_struct())
    )
    rejected = classified.filter(col("reason").isNotNull()).distinct()
    return rejected.join(films.select("id"), "id", "left_semi").withColumnRenamed(
        "name", "full_name"
    )

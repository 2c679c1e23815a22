"""DuckDB reference queries for the plans in ``stages``."""

from reeldex.plans.inputs_sql import (
    CURSOR,
    DOCUMENTS,
    EXTRACT,
    TIMESTAMPED_FILMS,
    TITLE,
    denormalize_films_sql,
)
from reeldex.plans.search_sql import SORT_BY_TITLE
from reeldex.plans.sync_sql import CURSORS, format_cursor_sql

SOURCE_IDS = """
SELECT 'film_work' AS table_name, id FROM film_work
UNION ALL SELECT 'genre', id FROM genre UNION ALL SELECT 'person', id FROM person"""

FILM_ROWS = (
    "SELECT id, title, description, rating, type, created, modified FROM film_work"
)

CHANGED_FILM_ROWS = f"{FILM_ROWS} WHERE modified > {CURSOR}"

HIGH_WATER_MARK = f"""
SELECT count(*) AS films, coalesce(max(modified), {CURSOR}) AS high_water FROM ({CHANGED_FILM_ROWS})"""

FILMS_IN_CHANGE_ORDER = f"""
SELECT id, modified, row_number() OVER (ORDER BY modified, id) AS position FROM {TIMESTAMPED_FILMS}"""

SAVED_CURSORS = f"""
SELECT job_name, valid, {format_cursor_sql("micros")} AS cursor_iso,
    EXISTS (SELECT 1 FROM film_work WHERE epoch_us(modified) > micros) AS behind
FROM {CURSORS}"""

FILM_CURSORS = f"SELECT id, {format_cursor_sql('epoch_us(modified)')} AS cursor_iso FROM {TIMESTAMPED_FILMS}"

FILMS_WITH_GENRE_LINKS = (
    "SELECT id, genre_id FROM film_work LEFT JOIN genre_film_work ON film_work_id = id"
)

FILMS_WITH_CREDITS = """
SELECT id, person_id, role FROM film_work LEFT JOIN person_film_work ON film_work_id = id"""

NAMED_GENRE_LINKS = """
SELECT film_work_id AS id, genre_id, name AS genre
FROM genre_film_work LEFT JOIN genre g ON g.id = genre_id"""

NAMED_CREDITS = """
SELECT film_work_id AS id, person_id, full_name AS name, role
FROM person_film_work LEFT JOIN person p ON p.id = person_id"""

CREDITS_AS_PERSONS = f"""
SELECT id, {{'id': person_id, 'name': name, 'role': role}} AS person FROM ({NAMED_CREDITS})"""


def _linked_films_sql(target: str) -> str:
    return f"""(SELECT DISTINCT film_work_id AS id FROM {target}_film_work
    WHERE film_work_id IS NOT NULL AND {target}_id IN (SELECT id FROM {target}))"""


GENRES_PER_FILM = (
    f"SELECT id, genres FROM {denormalize_films_sql(_linked_films_sql('genre'))}"
)

PERSONS_PER_FILM = (
    f"SELECT id, persons FROM {denormalize_films_sql(_linked_films_sql('person'))}"
)

GATHERED_FILMS = f"SELECT * FROM {denormalize_films_sql('film_work')}"

COMPLETE_PERSONS = f"""
SELECT id, [p FOR p IN persons IF p.name IS NOT NULL AND p.role IS NOT NULL] AS persons
FROM ({GATHERED_FILMS})"""

PERSONS_BY_ROLE = f"SELECT id, directors, actors, writers FROM ({DOCUMENTS})"

NAMES_BY_ROLE = (
    f"SELECT id, directors_names, actors_names, writers_names FROM ({DOCUMENTS})"
)

RATINGS_WITH_DEFAULTS = (
    "SELECT id, rating, coalesce(rating, 0.0) AS imdb_rating FROM film_work"
)

TEXTS_WITH_DEFAULTS = f"""
SELECT id, {TITLE} AS title, coalesce(description, '') AS description FROM film_work"""

EXTRACTED_GENRES = "SELECT row_id, coalesce(genres, []) AS genres FROM film_extract"

EXTRACTED_PERSONS = f"""
SELECT row_id, generate_subscripts(persons, 1)::INTEGER AS position, unnest(persons, recursive := true)
FROM {EXTRACT}"""

FIRST_PAGE_BY_TITLE = f"""
SELECT id, title, position::INTEGER AS rank FROM ({SORT_BY_TITLE}) WHERE position <= 10"""

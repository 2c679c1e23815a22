"""Shared SQL fragments for the plans' DuckDB reference queries.

The queries favor readability over speed and share no logic with the Spark code, so tests can
cross-check the two. They expect each input table to be registered as a view of the same name.
"""

DOCUMENT_COLUMNS = """id, imdb_rating, genres, title, description, directors, actors, writers,
    directors_names, actors_names, writers_names"""

CURSOR = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
TIMESTAMPED_FILMS = "(SELECT * FROM film_work WHERE modified IS NOT NULL)"
TITLE = "coalesce(nullif(title, ''), 'Untitled')"
KNOWN_ROLES = "('director', 'actor', 'writer')"


def denormalize_films_sql(films: str, prefix: str = "") -> str:
    """Return SQL that adds genres and persons to films; ``prefix`` selects alternate link and lookup tables."""
    return f"""(
    SELECT f.*,
        coalesce((SELECT list(DISTINCT g.name ORDER BY g.name)
                  FROM {prefix}genre_film_work l JOIN {prefix}genre g ON g.id = l.genre_id
                  WHERE l.film_work_id = f.id AND g.name IS NOT NULL), []) AS genres,
        coalesce((SELECT list({{'id': p.id, 'name': p.full_name, 'role': l.role}}
                              ORDER BY p.id, l.role NULLS FIRST)
                  FROM (SELECT DISTINCT * FROM {prefix}person_film_work) l
                  JOIN {prefix}person p ON p.id = l.person_id
                  WHERE l.film_work_id = f.id), []) AS persons
    FROM {films} f)"""


def to_documents_sql(denormalized_films: str, extra_columns: str = "") -> str:
    """Return SQL that converts denormalized film rows to documents and appends ``extra_columns``."""

    def persons_in_role_sql(role: str, element_expr: str) -> str:
        has_id_and_name = "p.id IS NOT NULL AND p.name IS NOT NULL"
        return f"[{element_expr} FOR p IN persons IF p.role = '{role}' AND {has_id_and_name}]"

    person_struct = "{'id': p.id, 'name': p.name}"
    return f"""(
    SELECT id, coalesce(TRY_CAST(rating AS DOUBLE), 0.0) AS imdb_rating, genres,
        {TITLE} AS title, coalesce(description, '') AS description,
        {persons_in_role_sql("director", person_struct)} AS directors,
        {persons_in_role_sql("actor", person_struct)} AS actors,
        {persons_in_role_sql("writer", person_struct)} AS writers,
        {persons_in_role_sql("director", "p.name")} AS directors_names,
        {persons_in_role_sql("actor", "p.name")} AS actors_names,
        {persons_in_role_sql("writer", "p.name")} AS writers_names,
        {extra_columns}
    FROM {denormalized_films})"""


def build_documents_sql(films: str, extra_columns: str = "", prefix: str = "") -> str:
    """Return SQL that builds documents from the given film rows."""
    return to_documents_sql(denormalize_films_sql(films, prefix), extra_columns)


def newest(versions: str, partition_by: str = "id") -> str:
    """Return SQL for the latest row per ``partition_by`` key, ignoring rows with a null ``modified``."""
    return f"""(
    SELECT * FROM {versions} WHERE modified IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {partition_by} ORDER BY modified DESC, change_id DESC NULLS LAST) = 1)"""


def differing_fields(left_alias: str, right_alias: str) -> str:
    """Return SQL for the sorted names of the fields that differ between two documents."""
    field_names = sorted(name.strip() for name in DOCUMENT_COLUMNS.split(","))
    diff_exprs = ", ".join(
        f"CASE WHEN {left_alias}.{name} <> {right_alias}.{name} THEN '{name}' END"
        for name in field_names
    )
    return f"[name FOR name IN [{diff_exprs}] IF name IS NOT NULL]"


DOCUMENTS = f"SELECT * FROM {build_documents_sql(TIMESTAMPED_FILMS)}"

# All film versions, each with the daily sync cycle in which it first appears.
VERSIONS = """(
    SELECT *, NULL::BIGINT AS change_id, 0 AS cycle FROM film_work
    UNION ALL BY NAME
    SELECT * EXCLUDE (arrived_at),
        dense_rank() OVER (ORDER BY floor(epoch_us(arrived_at) / 86400e6)) AS cycle
    FROM film_change)"""

DOCUMENT_GENRES = f"""(
    SELECT DISTINCT f.id, g.name AS genre
    FROM {TIMESTAMPED_FILMS} f JOIN genre_film_work l ON l.film_work_id = f.id
    JOIN genre g ON g.id = l.genre_id WHERE g.name IS NOT NULL)"""

DOCUMENT_CREDITS = f"""(
    SELECT DISTINCT f.id, l.person_id, p.full_name AS name, l.role
    FROM {TIMESTAMPED_FILMS} f JOIN person_film_work l ON l.film_work_id = f.id
    JOIN person p ON p.id = l.person_id
    WHERE p.full_name IS NOT NULL AND l.role IN {KNOWN_ROLES})"""


def _name_edits_cte(table: str, name_column: str) -> str:
    return f"""edited_{table} AS (
    SELECT t.id, CASE WHEN e.edit_id IS NULL THEN t.{name_column} ELSE e.new_name END AS {name_column}
    FROM {table} t LEFT JOIN catalog_edit e ON e.{table}_id = t.id AND e.edit_kind = 'rename_{table}'
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY e.edit_id DESC) = 1)"""


def _link_edits_cte(table: str, link_type: str, key_columns: str) -> str:
    return f"""edited_{table} AS (
    SELECT {key_columns} FROM (
        SELECT {key_columns}, NULL AS edit_id, 'add_{link_type}' AS edit_kind FROM {table}
        UNION ALL
        SELECT {key_columns}, edit_id, edit_kind FROM catalog_edit
        WHERE edit_kind IN ('add_{link_type}', 'remove_{link_type}'))
    QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY edit_id DESC NULLS LAST) = 1
        AND edit_kind = 'add_{link_type}')"""


# CTEs for the four link and lookup tables with all edits applied, prefixed with "edited_".
EDITED_TABLES = ", ".join(
    [
        _name_edits_cte("person", "full_name"),
        _name_edits_cte("genre", "name"),
        _link_edits_cte("person_film_work", "credit", "film_work_id, person_id, role"),
        _link_edits_cte("genre_film_work", "genre", "film_work_id, genre_id"),
    ]
)


def json_or_null(text_expr: str) -> str:
    """Return SQL that casts text to JSON, yielding null if it is invalid."""
    return f"CASE WHEN json_valid({text_expr}) THEN {text_expr}::JSON END"


def json_string(json_expr: str, path: str) -> str:
    """Return SQL that extracts the value at ``path``, yielding null unless it is a JSON string."""
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'VARCHAR' THEN {json_expr} ->> '{path}' END"


PLAIN_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"

# Deduplicated extract rows with the elements of their persons array, both parsed and raw.
EXTRACT = f"""(
    SELECT * EXCLUDE (persons, genres),
        [g FOR g IN coalesce(genres, []) IF g IS NOT NULL] AS genres,
        [{{'id': {json_string("e", "$.id")}, 'name': {json_string("e", "$.name")},
           'role': {json_string("e", "$.role")}}} FOR e IN coalesce(elements, [])] AS persons,
        coalesce(rating <> '' AND NOT regexp_full_match(rating, {PLAIN_DECIMAL}), false)
            OR (x.persons IS NOT NULL AND elements IS NULL) AS bad
    FROM (SELECT DISTINCT *,
              CASE WHEN json_type({json_or_null("persons")}) = 'ARRAY'
                   THEN json_extract({json_or_null("persons")}, '$[*]') END AS elements
          FROM film_extract) x)"""

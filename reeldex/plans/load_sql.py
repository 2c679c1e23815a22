"""DuckDB reference queries for the plans in ``load``."""

from reeldex.plans.inputs_sql import (
    CURSOR,
    DOCUMENT_COLUMNS,
    DOCUMENTS,
    EXTRACT,
    TIMESTAMPED_FILMS,
    VERSIONS,
    differing_fields,
    build_documents_sql,
    denormalize_films_sql,
    newest,
    to_documents_sql,
)

FULL_LOAD = DOCUMENTS

EXTRACT_CHANGED_FILMS = f"""
SELECT *, row_number() OVER (ORDER BY modified, id) AS position
FROM {denormalize_films_sql("film_work")} WHERE modified > {CURSOR}"""

ORDERED_BATCHES = f"""
SELECT (place - 1) // 100 + 1 AS batch_no, count(*) AS films,
    arg_min(id, place) AS first_id, arg_max(id, place) AS last_id, max(modified) AS high_water,
    max(modified) IS DISTINCT FROM lead(min(modified)) OVER (ORDER BY min(place)) AS safe_cursor
FROM (SELECT *, row_number() OVER (ORDER BY modified, id) AS place FROM {TIMESTAMPED_FILMS})
GROUP BY 1"""

_VALID_ROWS = f"(SELECT * FROM {EXTRACT} WHERE NOT bad)"

TRANSFORM_EXTRACT = (
    f"SELECT row_id, {DOCUMENT_COLUMNS} FROM {to_documents_sql(_VALID_ROWS, 'row_id')}"
)

RUN_COUNTS = f"""
SELECT (SELECT count(*) FROM film_extract) AS fetched,
    (SELECT count(*) - count(DISTINCT row_id) FROM film_extract) AS repeated,
    (SELECT count(*) FROM {EXTRACT} WHERE bad) AS bad_rows,
    count(*) AS transformed, count(DISTINCT id) AS loaded,
    coalesce(sum(len(persons) - len(directors) - len(actors) - len(writers)), 0)::BIGINT
        AS skipped_persons,
    max(modified) AS high_water
FROM {to_documents_sql(_VALID_ROWS, "persons, modified")}"""

UPSERT_BY_ID = f"""
SELECT id, coalesce(b.title, t.title) AS title,
    coalesce(b.description, t.description) AS description,
    coalesce(b.imdb_rating, t.imdb_rating) AS imdb_rating,
    CASE WHEN t.id IS NULL THEN 'inserted' WHEN b.id IS NULL THEN 'kept'
         WHEN len({differing_fields("t", "b")}) = 0 THEN 'unchanged' ELSE 'updated' END AS outcome,
    {differing_fields("t", "b")} AS changed_fields
FROM ({DOCUMENTS}) t FULL JOIN {build_documents_sql(newest("film_change"))} b USING (id)"""

_COMPACTED = f"""(
    SELECT *, count(*) OVER (PARTITION BY id) - 1 AS dropped FROM {newest(VERSIONS, "id, cycle")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC, cycle DESC) = 1)"""

COMPACT_COLLECTION = f"""
SELECT * FROM {build_documents_sql(_COMPACTED, "modified, cycle::INTEGER AS batch_no, dropped")}"""

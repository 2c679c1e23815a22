"""DuckDB reference queries for the plans in ``quality``."""

from reeldex.plans.inputs_sql import (
    DOCUMENTS,
    EXTRACT,
    KNOWN_ROLES,
    DOCUMENT_GENRES,
    TIMESTAMPED_FILMS,
)
from reeldex.plans.search_sql import search_ctes, paginate_sql
from reeldex.plans.single_search_sql import request_sql

_ACCEPTANCE_REQUESTS = " UNION ALL ".join(
    [
        request_sql(1, "query_string", "N//A"),
        request_sql(2, "fuzzy", "camp"),
        request_sql(3, "nested", field="actors", names=("Dravo Camp",)),
    ]
)

ACCEPTANCE_SUITE = f"""{search_ctes(_ACCEPTANCE_REQUESTS)}, pages AS ({paginate_sql()}), stored AS ({DOCUMENTS})
SELECT ['placeholder_search', 'fuzzy_word', 'nested_actor'][request_id] AS check_name,
    coalesce(total_hits, 0) AS observed, id AS top_id
FROM requests LEFT JOIN (SELECT * FROM pages WHERE rank = 1) USING (request_id)
UNION ALL SELECT 'all_documents', count(*), NULL FROM stored
UNION ALL SELECT 'one_writer', count(*), NULL FROM stored WHERE len(writers_names) = 1
UNION ALL SELECT 'no_director', count(*), NULL FROM stored WHERE len(directors_names) = 0
UNION ALL SELECT 'genre_buckets', least(count(DISTINCT genre), 100), NULL FROM {DOCUMENT_GENRES}
UNION ALL SELECT 'placeholder_in_page', count(*), NULL FROM pages JOIN stored s USING (id)
    WHERE request_id = 1 AND contains(s::VARCHAR, 'N/A')"""

_RULES = {
    "placeholder_title": "contains(title, 'N/A')",
    "placeholder_description": "contains(description, 'N/A')",
    "placeholder_genre": "contains(genres::VARCHAR, 'N/A')",
    "placeholder_person": "contains([directors_names, actors_names, writers_names]::VARCHAR, 'N/A')",
    "untitled": "title = 'Untitled'",
    "no_description": "description = ''",
    "zero_rating": "imdb_rating = 0",
    "bad_rating": "imdb_rating < 0 OR imdb_rating > 10 OR isnan(imdb_rating)",
    "no_genre": "len(genres) = 0",
    "no_director": "len(directors) = 0",
    "no_actor": "len(actors) = 0",
    "no_writer": "len(writers) = 0",
}

AUDIT_DOCUMENTS = f"WITH stored AS MATERIALIZED ({DOCUMENTS})" + " UNION ALL ".join(
    f" SELECT '{name}' AS rule_name, count(*) AS documents, min(id) AS example_id FROM stored WHERE {predicate}"
    for name, predicate in _RULES.items()
)


def _link_audit_sql(target: str) -> str:
    return f"""
    SELECT '{target}_film_work' AS link_table, finding,
        count(link) AS link_rows, count(DISTINCT link) AS distinct_rows
    FROM (SELECT unnest(['null_id', 'missing_film', 'missing_target', 'ok']) AS finding) LEFT JOIN (
        SELECT to_json(l) AS link, CASE
            WHEN film_work_id IS NULL OR {target}_id IS NULL THEN 'null_id'
            WHEN film_work_id NOT IN (SELECT id FROM film_work) THEN 'missing_film'
            WHEN {target}_id NOT IN (SELECT id FROM {target}) THEN 'missing_target'
            ELSE 'ok' END AS finding
        FROM {target}_film_work l) USING (finding)
    GROUP BY finding"""


LINK_AUDIT = f"{_link_audit_sql('genre')} UNION ALL {_link_audit_sql('person')}"

CREDIT_REJECTS = f"""
SELECT DISTINCT f.id, person_id, full_name, role,
    CASE WHEN full_name IS NULL OR role IS NULL THEN 'incomplete'
         WHEN role NOT IN {KNOWN_ROLES} THEN 'unknown_role' END AS reason
FROM person_film_work JOIN {TIMESTAMPED_FILMS} f ON f.id = film_work_id JOIN person p ON p.id = person_id
WHERE reason IS NOT NULL"""

# Rejected extract records. The payload is omitted because its exact serialization is unspecified.
EXTRACT_REJECT_REASONS = f"""
SELECT row_id, 0 AS position, id, 'bad_row' AS reason FROM {EXTRACT} WHERE bad
UNION ALL
SELECT row_id, place::INTEGER, id,
    CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN p.id IS NULL OR p.name IS NULL OR p.role IS NULL THEN 'incomplete'
         WHEN p.role NOT IN {KNOWN_ROLES} THEN 'unknown_role' END AS reason
FROM (SELECT row_id, id, generate_subscripts(persons, 1) AS place, unnest(elements) AS element,
          unnest(persons) AS p
      FROM {EXTRACT} WHERE NOT bad)
WHERE reason IS NOT NULL"""

QUARANTINE_REASONS = f"""
SELECT 'person_film_work' AS source, id, reason FROM ({CREDIT_REJECTS})
UNION ALL SELECT 'film_extract', id, reason FROM ({EXTRACT_REJECT_REASONS})"""

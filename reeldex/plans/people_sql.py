"""DuckDB reference queries for the plans in ``people``."""

from reeldex.plans.inputs_sql import DOCUMENTS, DOCUMENT_CREDITS, DOCUMENT_GENRES

PERSON_DOCUMENTS = f"""
WITH credits AS MATERIALIZED {DOCUMENT_CREDITS},
counts AS (
    SELECT p.id, p.full_name, count(DISTINCT c.id) AS films,
        count(*) FILTER (role = 'director') AS directed, count(*) FILTER (role = 'actor') AS acted,
        count(*) FILTER (role = 'writer') AS wrote
    FROM person p LEFT JOIN credits c ON c.person_id = p.id GROUP BY p.id, p.full_name),
named AS (
    SELECT person_id, list(DISTINCT genre ORDER BY genre) AS genres
    FROM credits JOIN {DOCUMENT_GENRES} USING (id) GROUP BY person_id),
best AS (
    SELECT person_id, list({{'id': id, 'title': title}} ORDER BY imdb_rating DESC, id)[:10] AS best_films
    FROM (SELECT DISTINCT person_id, id FROM credits) JOIN ({DOCUMENTS}) USING (id) GROUP BY person_id)
SELECT counts.*, coalesce(genres, []) AS genres, coalesce(best_films, []) AS best_films
FROM counts LEFT JOIN named ON named.person_id = id LEFT JOIN best ON best.person_id = id"""

"""DuckDB reference queries for the plans in ``facets``."""

from reeldex.plans.inputs_sql import DOCUMENT_CREDITS, DOCUMENT_GENRES, TITLE

GENRE_FACET = f"""
SELECT genre, count(*) AS doc_count, (row_number() OVER (ORDER BY count(*) DESC, genre))::INTEGER AS rank
FROM {DOCUMENT_GENRES} GROUP BY genre QUALIFY rank <= 100"""

TERMS_FACET = f"SELECT genre AS key, doc_count, rank FROM ({GENRE_FACET})"

PEOPLE_FACET = f"""
SELECT role, person_id, name, count(*) AS doc_count,
    (row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, person_id))::INTEGER AS rank
FROM {DOCUMENT_CREDITS} GROUP BY role, person_id, name QUALIFY rank <= 100"""

TOP_RATED_BY_GENRE = f"""
SELECT genre, id, (row_number() OVER (PARTITION BY genre ORDER BY rating DESC, id))::INTEGER AS rank,
    {TITLE} AS title, rating AS imdb_rating, count(*) OVER (PARTITION BY genre) AS rated_films,
    avg(rating) OVER (PARTITION BY genre) AS mean_rating
FROM {DOCUMENT_GENRES} JOIN film_work USING (id) WHERE rating > 0 AND rating <= 10 QUALIFY rank <= 10"""

# The exact counts that ``approx_people_per_genre`` estimates.
EXACT_PEOPLE_PER_GENRE = f"""
SELECT genre, role, count(DISTINCT id) AS documents, count(DISTINCT person_id) AS people
FROM {DOCUMENT_GENRES} JOIN {DOCUMENT_CREDITS} USING (id) GROUP BY genre, role"""

"""DuckDB reference queries for the plans in ``index``."""

from collections.abc import Sequence

from reeldex.functions.analyzer import DEFAULT_STEPS, POSSESSIVE_FIRST_STEPS
from reeldex.plans.inputs_sql import DOCUMENTS, VERSIONS, build_documents_sql, newest
from reeldex.plans.text_sql import analyze_sql

IS_TEXT_FIELD = r"field SIMILAR TO 'title|description|.*_names|.*\.name'"


def field_terms_sql(field_values: str, steps: Sequence[str] = DEFAULT_STEPS) -> str:
    """Return SQL that explodes ``field``/``text`` rows by ``term``, leaving keyword fields unanalyzed."""
    analyzed_sql = analyze_sql(
        f"(SELECT * FROM {field_values} WHERE {IS_TEXT_FIELD})", steps
    )
    return f"""(
    SELECT * EXCLUDE (place, arriving) FROM {analyzed_sql} WHERE term IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (text), text AS term FROM {field_values} WHERE NOT {IS_TEXT_FIELD})"""


def _postings(documents: str, steps: Sequence[str] = DEFAULT_STEPS) -> str:
    return f"""(
    WITH indexed AS MATERIALIZED ({documents}),
    listed AS (
        SELECT id, 'directors' AS path, unnest(directors) AS p FROM indexed
        UNION ALL SELECT id, 'actors', unnest(actors) FROM indexed
        UNION ALL SELECT id, 'writers', unnest(writers) FROM indexed),
    field_values AS (
        SELECT id, unnest(['id', 'title', 'title.raw', 'description']) AS field, '' AS child,
            unnest([id, title, title, description]) AS text FROM indexed
        UNION ALL SELECT id, 'genres', '', unnest(genres) FROM indexed
        UNION ALL SELECT id, path || unnest(['_names', '.name', '.id']), unnest(['', p.id, p.id]),
            unnest([p.name, p.name, p.id]) FROM listed)
    SELECT id, field, child, term, count(*) AS tf,
        (sum(count(*)) OVER (PARTITION BY id, field, child))::BIGINT AS dl
    FROM {field_terms_sql("field_values", steps)} GROUP BY id, field, child, term)"""


POSTINGS = f"SELECT * FROM {_postings(DOCUMENTS)}"
TERM_TABLE = BUILD_SEARCH_INDEX = POSTINGS

TERM_DICTIONARY = f"""
SELECT field, term, count(*) AS df, count(DISTINCT id) AS documents, sum(tf)::BIGINT AS occurrences
FROM ({POSTINGS}) GROUP BY field, term"""

FIELD_STATISTICS = f"""
SELECT field, count(DISTINCT (id, child)) AS units, sum(tf)::BIGINT AS total_terms,
    total_terms / units AS avgdl, max(dl) AS max_dl, count(DISTINCT term) AS distinct_terms
FROM ({POSTINGS}) GROUP BY field"""


def postings_with_stats_sql(documents: str) -> str:
    """Return SQL for the postings of ``documents`` with the statistics needed for BM25."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY field, term) AS df,
        count(DISTINCT (id, child)) OVER (PARTITION BY field) AS units,
        sum(tf) OVER (PARTITION BY field) / units AS avgdl
    FROM {_postings(documents)})"""


def bm25_sql(doc_freq: str = "df") -> str:
    """Return the SQL expression for the BM25 weight of a ``postings_with_stats_sql`` row."""
    idf = f"ln(1 + (units - {doc_freq} + 0.5e0) / ({doc_freq} + 0.5e0))"
    return f"{idf} * tf * 2.2e0 / (tf + 1.2e0 * (0.25e0 + 0.75e0 * dl / avgdl))"


BM25_WEIGHTS = f"SELECT id, field, child, term, {bm25_sql()} AS weight FROM {postings_with_stats_sql(DOCUMENTS)}"

UPDATE_SEARCH_INDEX = f"""
SELECT id, field, child, term, b.tf AS tf_before, b.dl AS dl_before, a.tf AS tf_after, a.dl AS dl_after
FROM ({POSTINGS}) b
FULL JOIN {_postings(build_documents_sql(newest(VERSIONS)))} a USING (id, field, child, term)
WHERE b.tf IS DISTINCT FROM a.tf OR b.dl IS DISTINCT FROM a.dl"""

REINDEX_NEW_ANALYZER = f"""
SELECT field, term, count(*) FILTER (NOT anew) AS df_before, count(*) FILTER (anew) AS df_after
FROM (SELECT *, false AS anew FROM ({POSTINGS})
      UNION ALL SELECT *, true FROM {_postings(DOCUMENTS, POSSESSIVE_FIRST_STEPS)})
GROUP BY field, term HAVING df_before <> df_after"""

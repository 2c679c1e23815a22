"""DuckDB reference queries for the plans in ``search``."""

from reeldex.plans.index_sql import (
    BM25_WEIGHTS,
    bm25_sql,
    postings_with_stats_sql,
    field_terms_sql,
)
from reeldex.plans.inputs_sql import (
    DOCUMENT_COLUMNS,
    DOCUMENTS,
    DOCUMENT_GENRES,
    TIMESTAMPED_FILMS,
    TITLE,
)
from reeldex.plans.text_sql import analyze_sql, within_edit_distance_sql

ROOT_FIELDS = """['title', 'description', 'directors_names', 'actors_names', 'writers_names',
    'id', 'genres', 'title.raw']"""
RELEVANCE_ORDER = "round(score, 6) DESC, id"

_FUZZY_PAIRS = """(
    SELECT DISTINCT q.term AS a, v.term AS b,
        CASE WHEN length(a) <= 2 THEN 0 WHEN length(a) <= 5 THEN 1 ELSE 2 END AS budget
    FROM fuzzy_terms q JOIN vocabulary v USING (field))"""


def search_ctes(requests_query: str, documents_query: str = DOCUMENTS) -> str:
    """Build a WITH clause that defines the ``expansions`` and ``hits`` CTEs for the given requests."""
    return rf"""
WITH requests AS ({requests_query}),
postings AS MATERIALIZED {postings_with_stats_sql(documents_query)},
vocabulary AS (SELECT DISTINCT field, term, df FROM postings),
all_clauses AS (
    SELECT request_id, kind, field_name AS path, 0 AS clause_no, query_text AS text, unnest(CASE
        WHEN kind IN ('term', 'match') THEN [field_name]
        WHEN kind IN ('multi_match', 'fuzzy') THEN list_distinct(field_names)
        WHEN kind = 'query_string' THEN {ROOT_FIELDS} END) AS field
    FROM requests
    UNION ALL
    SELECT request_id, kind, field_name, generate_subscripts(clauses, 1),
        unnest(clauses).query_text, unnest(clauses).field_name
    FROM requests WHERE kind IN ('must', 'nested')),
usable_clauses AS (
    SELECT * FROM all_clauses WHERE CASE kind
        WHEN 'term' THEN field SIMILAR TO 'id|genres|title\.raw|.*\.id'
        WHEN 'nested' THEN text <> '' AND field IN (path || '.name', path || '.id')
        ELSE text <> '' AND list_contains({ROOT_FIELDS}, field) END),
query_terms AS MATERIALIZED {field_terms_sql("usable_clauses")},
fuzzy_terms AS (SELECT DISTINCT field, term FROM query_terms WHERE kind = 'fuzzy'),
expansions AS (
    SELECT *, max(df) OVER (PARTITION BY field, query_term) AS blended_df FROM (
        SELECT q.field, a AS query_term, b AS term, distance,
            1 - distance / least(length(a), length(b)) AS boost, df
        FROM {within_edit_distance_sql(_FUZZY_PAIRS)} JOIN fuzzy_terms q ON q.term = a
        JOIN vocabulary v ON v.field = q.field AND v.term = b
        QUALIFY row_number() OVER (PARTITION BY q.field, a ORDER BY distance, b) <= 50)),
clause_scores AS (
    SELECT request_id, kind, clause_no, field, id, child, sum({bm25_sql()}) AS score
    FROM query_terms JOIN postings USING (field, term) WHERE kind <> 'fuzzy' GROUP BY ALL
    UNION ALL
    SELECT request_id, kind, clause_no, q.field, id, child, sum(boost * {bm25_sql("blended_df")})
    FROM query_terms q JOIN expansions e ON e.field = q.field AND e.query_term = q.term
    JOIN postings p ON p.field = e.field AND p.term = e.term WHERE kind = 'fuzzy' GROUP BY ALL),
hits AS (
    SELECT request_id, id, CASE WHEN kind = 'term' THEN 1 ELSE max(score) END AS score
    FROM clause_scores WHERE kind NOT IN ('must', 'nested') GROUP BY request_id, kind, id
    UNION ALL
    SELECT request_id, id, avg(score) FROM (
        SELECT request_id, id, child, sum(score) AS score
        FROM clause_scores JOIN requests USING (request_id, kind) WHERE kind IN ('must', 'nested')
        GROUP BY request_id, id, child, clauses HAVING count(*) = len(clauses))
    GROUP BY request_id, id
    UNION ALL
    SELECT request_id, id, 1 FROM requests, postings WHERE kind = 'match_all' AND field = 'id')"""


def paginate_sql(
    hits: str = "hits", order: str = RELEVANCE_ORDER, shown: str = "score"
) -> str:
    """Build a query for each request's first page of hits, with rank and total hit count."""
    return f"""
    SELECT request_id, id, (row_number() OVER (PARTITION BY request_id ORDER BY {order}))::INTEGER AS rank,
        {shown}, count(*) OVER (PARTITION BY request_id) AS total_hits
    FROM {hits} JOIN requests USING (request_id) QUALIFY rank <= coalesce(page_size, 10)"""


def _search_ctes_for_kind(kind: str) -> str:
    return search_ctes(f"SELECT * FROM search_request WHERE kind = '{kind}'")


_ALL_REQUESTS_CTES = search_ctes("SELECT * FROM search_request")

# One response row per request. Requires the ``requests``, ``hits`` and ``pages`` CTEs.
RESPONSES = """
SELECT request_id,
    coalesce(kind IN ('match_all', 'term', 'match', 'multi_match', 'fuzzy', 'query_string', 'must',
                      'nested'), false) AS supported,
    (SELECT count(*) FROM hits h WHERE h.request_id = r.request_id) AS total_hits,
    coalesce((SELECT list(id ORDER BY rank) FROM pages p WHERE p.request_id = r.request_id), [])
        AS hit_ids,
    (SELECT max(score) FROM hits h WHERE h.request_id = r.request_id) AS max_score
FROM requests r"""

SEARCH_BATCH = f"{_ALL_REQUESTS_CTES}, pages AS ({paginate_sql()}) {RESPONSES}"

COUNT_HITS = f"SELECT request_id, total_hits FROM ({SEARCH_BATCH})"

TERM_LOOKUP = f"""{_search_ctes_for_kind("term")}
SELECT request_id, {DOCUMENT_COLUMNS}, total_hits FROM ({paginate_sql()}) JOIN ({DOCUMENTS}) USING (id)"""

BULK_LOOKUP = f"""
SELECT *, d.id IS NOT NULL AS found
FROM (SELECT DISTINCT id FROM film_change) LEFT JOIN ({DOCUMENTS}) d USING (id)"""

MATCH_SEARCH = f"{_search_ctes_for_kind('match')} SELECT * FROM hits"
MATCH_PAGES = _search_ctes_for_kind("match") + paginate_sql()
MULTI_MATCH_SEARCH = _search_ctes_for_kind("multi_match") + paginate_sql()
FUZZY_SEARCH = _search_ctes_for_kind("fuzzy") + paginate_sql()
ALL_FIELDS_SEARCH = _search_ctes_for_kind("query_string") + paginate_sql()
NESTED_SEARCH = _search_ctes_for_kind("nested") + paginate_sql()
BOOL_MUST_SEARCH = _search_ctes_for_kind("must") + paginate_sql()

FUZZY_EXPANSIONS = f"""{_search_ctes_for_kind("fuzzy")}
SELECT DISTINCT request_id, e.*
FROM query_terms q JOIN expansions e ON e.field = q.field AND e.query_term = q.term"""

FACETED_SEARCH = f"""{_ALL_REQUESTS_CTES}
SELECT request_id, genre, count(*) AS doc_count,
    (row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, genre))::INTEGER AS rank,
    total_hits
FROM (SELECT *, count(*) OVER (PARTITION BY request_id) AS total_hits FROM hits)
JOIN {DOCUMENT_GENRES} USING (id)
GROUP BY request_id, genre, total_hits QUALIFY rank <= 100"""

SEARCH_SORTED_BY_TITLE = _ALL_REQUESTS_CTES + paginate_sql(
    f"hits JOIN ({DOCUMENTS}) USING (id)", order="title, id", shown="title, imdb_rating"
)

SORT_BY_TITLE = f"""
SELECT *, row_number() OVER (ORDER BY title, id) AS position
FROM (SELECT id, {TITLE} AS title FROM {TIMESTAMPED_FILMS})"""

MATCH_EXTRACT_TITLES = f"""
WITH asked AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS needed FROM (
        SELECT DISTINCT row_id, term
        FROM {analyze_sql("(SELECT row_id, title AS text FROM film_extract)")} WHERE term IS NOT NULL)),
hits AS (
    SELECT row_id, id, sum(weight) AS score FROM asked JOIN ({BM25_WEIGHTS}) USING (term)
    WHERE field = 'title' GROUP BY row_id, id, needed HAVING count(*) = needed)
SELECT row_id, count(id) OVER (PARTITION BY row_id) AS total_hits, id AS best_id, score
FROM (SELECT DISTINCT row_id FROM film_extract) LEFT JOIN hits USING (row_id)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {RELEVANCE_ORDER}) = 1"""

SIMILAR_FILMS = f"""
WITH requests AS (SELECT * FROM search_request WHERE kind = 'term' AND field_name = 'id'),
weights AS MATERIALIZED (SELECT * FROM ({BM25_WEIGHTS}) WHERE field = 'description'),
telling AS (
    SELECT request_id, id AS seed, term FROM requests JOIN weights ON id = query_text
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(weight, 6) DESC, term) <= 25),
hits AS (
    SELECT request_id, id, sum(weight) AS score FROM telling JOIN weights USING (term)
    WHERE id <> seed GROUP BY request_id, id)
{paginate_sql()}"""

_CLICK_LOG_REQUESTS = """
    SELECT DISTINCT query_text AS request_id, 'multi_match' AS kind, query_text, ['title', 'description',
        'directors_names', 'actors_names', 'writers_names', 'genres'] AS field_names
    FROM search_click UNION ALL BY NAME SELECT * EXCLUDE (request_id) FROM search_request WHERE false"""

EVALUATE_RANKING = f"""{search_ctes(_CLICK_LOG_REQUESTS)}, pages AS ({paginate_sql()})
SELECT request_id AS query_text, id, clicks, top_id, rank, CASE
    WHEN id NOT IN (SELECT id FROM {TIMESTAMPED_FILMS}) THEN 'no_document' WHEN top_id IS NULL THEN 'no_hits'
    WHEN hits.score IS NULL THEN 'not_matched' WHEN rank IS NULL THEN 'beyond_page' ELSE 'on_page'
    END AS outcome
FROM (SELECT query_text AS request_id, film_work_id AS id, count(DISTINCT click_id) AS clicks
      FROM search_click WHERE query_text IS NOT NULL AND film_work_id IS NOT NULL GROUP BY ALL)
LEFT JOIN hits USING (request_id, id) LEFT JOIN pages USING (request_id, id)
LEFT JOIN (SELECT request_id, id AS top_id FROM pages WHERE rank = 1) USING (request_id)"""

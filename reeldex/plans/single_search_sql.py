"""DuckDB reference queries for the plans in ``single_search``, using their default arguments."""

from reeldex.plans.index_sql import bm25_sql
from reeldex.plans.search_sql import search_ctes

SAMPLE_FIELDS = "['actors_names', 'writers_names', 'title', 'description', 'genres']"


def request_sql(
    request_id: int,
    kind: str,
    query_text: str = "",
    field: str = "",
    names: tuple[str, ...] = (),
) -> str:
    """Build a SELECT for one request row; each entry in ``names`` becomes a clause on ``actors.name``."""
    clauses = ", ".join(
        f"{{'field_name': 'actors.name', 'query_text': '{name}'}}" for name in names
    )
    return f"""
    SELECT {request_id} AS request_id, '{kind}' AS kind, '{query_text}' AS query_text, '{field}' AS field_name,
        {SAMPLE_FIELDS} AS field_names,
        [{clauses}]::STRUCT(field_name VARCHAR, query_text VARCHAR)[] AS clauses, 10 AS page_size"""


def _hits_sql(request_query: str) -> str:
    return f"{search_ctes(request_query)} SELECT id, score FROM hits"


MATCH_ALL = _hits_sql(request_sql(1, "match_all"))
MATCH = _hits_sql(request_sql(1, "match", "Dravo Camp", "actors_names"))
MULTI_MATCH = _hits_sql(request_sql(1, "multi_match", "camp"))
FUZZY_MATCH = _hits_sql(request_sql(1, "fuzzy", "camp"))
SEARCH_ALL_FIELDS = _hits_sql(request_sql(1, "query_string", "N//A"))
NESTED_MATCH = _hits_sql(
    request_sql(1, "nested", field="actors", names=("Dravo Camp",))
)
WHOLE_NAME_MATCH = _hits_sql(
    request_sql(1, "nested", field="actors", names=("Dravo", "Camp"))
)

EXPLAIN_SCORES = f"""{search_ctes(request_sql(1, "multi_match", "camp"))}
SELECT id, field, term, {bm25_sql()} AS weight FROM query_terms JOIN postings USING (field, term)"""

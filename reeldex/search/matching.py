"""Match and score a batch of search requests in a single pass over the postings.

Each request is normalized to clauses of field and query text. ``must`` and ``nested`` require all
clauses to match and sum their scores; the other kinds require one match and take the maximum.
Requests with identical queries share a ``search_key`` and are evaluated once.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from reeldex.functions.analyzer import Analyzer, term_counts
from reeldex.functions.evaluation import built_once
from reeldex.operators.pruning import build_pushdown_filter
from reeldex.schema import KEYWORD_FIELDS, NESTED_FIELDS, ROOT_FIELDS
from reeldex.search.fuzzy import expand_terms
from reeldex.search.index import SearchIndex, field_terms, explode_keyword_values
from reeldex.search.requests import KINDS
from reeldex.search.results import Askers, Results
from reeldex.workspace import (
    broadcast_if_small,
    pin,
    materialize_with_metrics,
    materialize_for_join,
    size_in_bytes,
)

_SEARCH_KEY_COLUMNS = ["kind", "query_text", "field_name", "field_names", "clauses"]
_MATCH_ALL_KEY = b"match_all"


def search(
    index: SearchIndex, requests: DataFrame, boosts: Mapping[str, float] | None = None
) -> Results:
    """Execute a batch of requests. An invalid request returns no hits and does not affect the others.

    ``boosts`` maps field names to score multipliers.
    """
    kind = col("kind")
    request_batch, metrics = Askers.pin(
        _with_search_key(requests),
        fuzzy=count_if(kind == "fuzzy"),
        match_all=count_if(kind == "match_all"),
    )
    queries = request_batch.rows.select("search_key", *_SEARCH_KEY_COLUMNS).distinct()
    weights = term_weights(
        index, queries, "search_key", expand_fuzzy=metrics["fuzzy"] > 0
    )
    factors = (
        when(col("field") == field, boost) for field, boost in (boosts or {}).items()
    )
    hits = _aggregate_scores(
        weights.withColumn("weight", col("weight") * coalesce(*factors, lit(1.0)))
    )
    if metrics["match_all"]:
        id_postings = index.postings.filter(col("field") == "id")
        hits = hits.union(id_postings.select(lit(_MATCH_ALL_KEY), "id", lit(1.0)))
    return Results(request_batch, pin(hits))


def match_all(documents: DataFrame) -> DataFrame:
    """Return every document's ``id`` with a ``score`` of 1. No index is required."""
    return documents.select("id", lit(1.0).alias("score"))


def look_up_terms(documents: DataFrame, requests: DataFrame) -> Results:
    """Execute only the ``term`` requests, which need no term statistics and therefore no index.

    Requested IDs are pushed down to the scan, and other fields are read only if they are queried.
    """
    request_batch, _ = Askers.pin(
        _with_search_key(requests.filter(col("kind") == "term"))
    )
    queries = request_batch.rows.selectExpr(
        "search_key", "field_name AS field", "query_text AS term"
    )
    valid_queries, metrics = materialize_with_metrics(
        queries.filter(col("field").isin(KEYWORD_FIELDS)).distinct(),
        fields=collect_set("field"),
        ids=count_if(col("field") == "id"),
        size=size_in_bytes(*queries.columns),
    )
    ids = valid_queries.filter("field = 'id'").select(col("term").alias("id"))
    keywords = explode_keyword_values(
        documents.filter(build_pushdown_filter(ids, "id", metrics["ids"])), ["id"]
    )
    if other_fields := sorted(set(metrics["fields"]) - {"id"}):
        keywords = keywords.union(explode_keyword_values(documents, other_fields))
    hits = keywords.join(
        broadcast_if_small(valid_queries, metrics["size"]), ["field", "term"]
    )
    return Results(
        request_batch,
        pin(hits.select("search_key", "id").distinct().withColumn("score", lit(1.0))),
    )


def term_weights(
    index: SearchIndex, requests: DataFrame, key_column: str, expand_fuzzy: bool = False
) -> DataFrame:
    """Return the score contributions: one ``weight`` per clause and matching posting.

    ``key_column`` identifies a request. Fuzzy requests are skipped unless ``expand_fuzzy`` is set.
    Exact lookups are not ranked, so their postings have a constant weight of 1.
    """
    request_terms = materialize_for_join(
        query_terms(requests, index.analyzer, key_column)
    )
    is_fuzzy = col("kind") == "fuzzy"
    repeats = col("repeats").cast("double")
    term_columns = [key_column, "required", "clause_no", "field", "term"]
    exact_terms = request_terms.filter(~is_fuzzy).withColumnRenamed(
        "query_term", "term"
    )
    terms = index.with_frequency(exact_terms).select(
        *term_columns, "df", when(col("kind") != "term", repeats).alias("factor")
    )
    if expand_fuzzy:
        fuzzy_terms = request_terms.filter(is_fuzzy)
        expansions = fuzzy_terms.join(
            expand_terms(fuzzy_terms, index), ["field", "query_term"]
        )
        terms = terms.union(
            expansions.select(*term_columns, "blended_df", col("boost") * repeats)
        )
    weight = coalesce(col("factor") * col("weight"), lit(1.0))
    return index.weigh(terms).withColumn("weight", weight).drop("factor")


def fuzzy_expansions(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Return the indexed terms that each fuzzy request expands to, by field and query term."""
    fuzzy_requests = requests.filter(col("kind") == "fuzzy")
    terms = query_terms(fuzzy_requests, index.analyzer, "request_id").select(
        "request_id", "field", "query_term"
    )
    terms = pin(terms)
    expansions = materialize_for_join(expand_terms(terms, index))
    return terms.join(expansions, ["field", "query_term"]).select(
        "request_id", *expansions.columns
    )


def query_terms(requests: DataFrame, analyzer: Analyzer, key_column: str) -> DataFrame:
    """Return one row per request, clause and distinct ``query_term``, with its count in ``repeats``.

    ``required`` is the number of clauses that a hit must match. A clause on a field that the
    request kind does not support produces no rows, so it never matches.
    """
    required = (
        when(_requires_all_clauses(), size("clauses")).otherwise(1).alias("required")
    )
    exploded_counts = inline(built_once(term_counts, "terms")).alias(
        "query_term", "repeats"
    )
    return (
        requests.select("*", posexplode(_clauses()).alias("clause_no", "clause"))
        .filter(_is_searchable())
        .withColumns(
            {"field": col("clause.field_name"), "value": col("clause.query_text")}
        )
        .withColumn("terms", field_terms(analyzer))
        .select(key_column, "kind", required, "clause_no", "field", exploded_counts)
    )


def _requires_all_clauses() -> Column:
    return col("kind").isin("must", "nested")


@cache
def _clauses() -> Column:
    """Return a request's explicit clauses, or build one from its query text for each target field."""
    kind = col("kind")
    fields = (
        when(kind.isin("term", "match"), array("field_name"))
        .when(kind.isin("multi_match", "fuzzy"), array_distinct("field_names"))
        .when(kind == "query_string", lit(ROOT_FIELDS))
    )
    field_clauses = transform(
        fields, lambda name: struct(name.alias("field_name"), "query_text")
    )
    return when(_requires_all_clauses(), col("clauses")).otherwise(field_clauses)


@cache
def _is_searchable() -> Column:
    """Check whether a clause's field is valid for its request. Only exact lookups allow empty text."""
    kind = col("kind")
    field = col("clause.field_name")
    text = col("clause.query_text")
    matches_path = field.isin(NESTED_FIELDS) & (
        substring_index(field, ".", 1) == col("field_name")
    )
    is_rankable = when(kind == "nested", matches_path).otherwise(
        field.isin(ROOT_FIELDS)
    )
    return when(kind == "term", field.isin(KEYWORD_FIELDS)).otherwise(
        is_rankable & (text != "")
    )


def _with_search_key(requests: DataFrame) -> DataFrame:
    kind = col("kind")
    fingerprint = unhex(sha2(to_json(struct(*_SEARCH_KEY_COLUMNS)), 256))
    search_key = when(kind == "match_all", lit(_MATCH_ALL_KEY)).otherwise(fingerprint)
    return requests.withColumns(
        {"search_key": search_key, "supported": kind.isin(KINDS).eqNullSafe(True)}
    )


def _aggregate_scores(weighted_postings: DataFrame) -> DataFrame:
    """Aggregate term weights into scores per clause, then per nested person, then per document.

    Term weights are partially summed before the first shuffle; the remaining steps share a second one.
    """
    score = col("score")
    group_keys = ["search_key", "id", "child", "required"]
    return (
        weighted_postings.select(*group_keys, "clause_no", col("weight").alias("score"))
        .groupBy(*group_keys, "clause_no")
        .agg(F.sum(score).alias("score"))
        .repartition("search_key", "id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("matched"),
            when(col("required") > 1, F.sum(score))
            .otherwise(F.max(score))
            .alias("score"),
        )
        .filter(col("matched") >= col("required"))
        .groupBy("search_key", "id")
        .agg(avg(score).alias("score"))
    )

"""Query plans for single search requests built in Python. Defaults match the acceptance check queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reeldex.jobs.acceptance import (
    PLACEHOLDER_QUERY,
    SAMPLE_ACTOR,
    SAMPLE_FIELDS,
    SAMPLE_WORD,
)
from reeldex.plans import inputs
from reeldex.schema import ROOT_FIELDS
from reeldex.search import matching, requests
from reeldex.search.requests import Request


def match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with a constant score of 1."""
    return matching.match_all(inputs.load_base_documents(spark, data_dir))


def match(
    spark: SparkSession,
    data_dir: str,
    query_text: str = SAMPLE_ACTOR,
    field: str = "actors_names",
) -> DataFrame:
    """Return documents that match any query term in the given field."""
    return _run_search(spark, data_dir, requests.match(field, query_text), [field])


def multi_match(
    spark: SparkSession, data_dir: str, query_text: str = SAMPLE_WORD
) -> DataFrame:
    """Return documents that match any query term, scored by the best-matching field."""
    return _run_search(
        spark, data_dir, requests.multi_match(SAMPLE_FIELDS, query_text), SAMPLE_FIELDS
    )


def fuzzy_match(
    spark: SparkSession, data_dir: str, query_text: str = SAMPLE_WORD
) -> DataFrame:
    """Return documents that match any query term within the allowed edit distance."""
    return _run_search(
        spark, data_dir, requests.fuzzy(SAMPLE_FIELDS, query_text), SAMPLE_FIELDS
    )


def search_all_fields(
    spark: SparkSession, data_dir: str, query_text: str = PLACEHOLDER_QUERY
) -> DataFrame:
    """Return documents that match any query term in any root field."""
    return _run_search(spark, data_dir, requests.free_text(query_text), ROOT_FIELDS)


def nested_match(
    spark: SparkSession, data_dir: str, name: str = SAMPLE_ACTOR
) -> DataFrame:
    """Return documents in which an actor matches any token of ``name``."""
    request = requests.nested("actors", [("actors.name", name)])
    return _run_search(spark, data_dir, request, ["actors.name"])


def whole_name_match(
    spark: SparkSession, data_dir: str, name: str = SAMPLE_ACTOR
) -> DataFrame:
    """Return documents in which a single actor matches every token of ``name``."""
    request = requests.nested(
        "actors", [("actors.name", token) for token in name.split()]
    )
    return _run_search(spark, data_dir, request, ["actors.name"])


def explain_scores(
    spark: SparkSession, data_dir: str, query_text: str = SAMPLE_WORD
) -> DataFrame:
    """Break down ``multi_match`` scores into one BM25 weight per hit, field and term."""
    request_df = requests.request_table(
        spark, [requests.multi_match(SAMPLE_FIELDS, query_text)]
    )
    weights_df = matching.term_weights(
        inputs.index(spark, data_dir, SAMPLE_FIELDS), request_df, "request_id"
    )
    return weights_df.select("id", "field", "term", "weight")


def _run_search(
    spark: SparkSession, data_dir: str, request: Request, fields: Sequence[str]
) -> DataFrame:
    index = inputs.index(spark, data_dir, fields)
    return matching.search(index, requests.request_table(spark, [request])).hits.select(
        "id", "score"
    )

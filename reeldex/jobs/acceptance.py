"""Acceptance checks that a newly loaded collection must pass before it serves searches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, element_at, lit, size

from reeldex.operators.audits import count_by_rule, has_placeholder
from reeldex.operators.facets import facet, explode_keyword_values
from reeldex.schema import ROOT_FIELDS
from reeldex.search import requests
from reeldex.search.index import SearchIndex
from reeldex.search.matching import search
from reeldex.search.results import with_documents
from reeldex.workspace import pin

# Sample search inputs: the placeholder as typed into a search box, a word, an actor, and the
# fields to search for that word.
PLACEHOLDER_QUERY = "N//A"
SAMPLE_WORD = "camp"
SAMPLE_ACTOR = "Dravo Camp"
SAMPLE_FIELDS = ["actors_names", "writers_names", "title", "description", "genres"]

CHECKED_FIELDS = [*ROOT_FIELDS, "actors.name"]


class AcceptanceCheckError(AssertionError):
    """Raised when one or more acceptance checks do not return the expected values."""


def run_checks(
    documents: DataFrame,
    index: SearchIndex,
    word: str = SAMPLE_WORD,
    actor: str = SAMPLE_ACTOR,
) -> DataFrame:
    """Return one row per ``check_name`` with its ``observed`` count and, for searches, its ``top_id``."""
    search_requests = {
        "placeholder_search": requests.free_text(PLACEHOLDER_QUERY),
        "fuzzy_word": requests.fuzzy(SAMPLE_FIELDS, word),
        "nested_actor": requests.nested("actors", [("actors.name", actor)]),
    }
    results = search(
        index, requests.request_table(documents.sparkSession, search_requests.values())
    )
    check_name = element_at(lit(list(search_requests)), col("request_id").cast("int"))
    pages = pin(results.pages().drop("total_hits"))
    search_summary = results.totals().join(
        pages.filter("rank = 1"), "request_id", "left"
    )

    count_rules = {
        "all_documents": lit(True),
        "one_writer": size("writers_names") == 1,
        "no_director": size("directors_names") == 0,
    }
    placeholder_page = with_documents(
        pages.filter(check_name == "placeholder_search"), documents
    )
    buckets = facet(explode_keyword_values(documents, "genres", "genre"), "genre")
    count_checks = (
        count_by_rule(documents, count_rules)
        .union(
            count_by_rule(placeholder_page, {"placeholder_in_page": has_placeholder()})
        )
        .select("rule_name", "documents")
        .union(buckets.agg(lit("genre_buckets"), count("*")))
        .toDF("check_name", "observed")
    )
    search_checks = search_summary.select(check_name, "total_hits", "id").toDF(
        "check_name", "observed", "top_id"
    )
    return search_checks.unionByName(count_checks, allowMissingColumns=True)


def assert_checks_pass(
    checks: DataFrame, expected: Mapping[str, Mapping[str, object]]
) -> None:
    """Raise unless the checks match the expected values, such as ``{"fuzzy_word": {"observed": 24}}``."""
    actual = {row.check_name: row.asDict() for row in checks.collect()}
    failures = [
        f"{name}.{column} is {actual.get(name, {}).get(column)!r}, expected {value!r}"
        for name, values in expected.items()
        for column, value in values.items()
        if name not in actual or actual[name].get(column) != value
    ]
    if failures:
        raise AcceptanceCheckError("; ".join(failures))

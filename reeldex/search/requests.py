"""Search requests, represented as DataFrame rows so that a whole batch runs in one job.

Use these functions to build requests from Python::

    requests = request_table(spark, [match("title", "summer camp"), term("genres", "Comedy")])
"""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeldex.sources.tables import SCHEMAS

KINDS = [
    "match_all",
    "term",
    "match",
    "multi_match",
    "fuzzy",
    "query_string",
    "must",
    "nested",
]
DEFAULT_PAGE_SIZE = 10

Request = dict[str, Any]
Clause = tuple[str, str]


def match_all(page_size: int | None = None) -> Request:
    """Build a request that matches every document with a score of 1."""
    return {"kind": "match_all", "page_size": page_size}


def term(field: str, value: str, page_size: int | None = None) -> Request:
    """Build an exact-match request on a keyword field. Every hit has a score of 1."""
    return {
        "kind": "term",
        "field_name": field,
        "query_text": value,
        "page_size": page_size,
    }


def match(field: str, text: str, page_size: int | None = None) -> Request:
    """Build a request that matches any term of ``text`` in one root field."""
    return {
        "kind": "match",
        "field_name": field,
        "query_text": text,
        "page_size": page_size,
    }


def multi_match(
    fields: Sequence[str], text: str, page_size: int | None = None
) -> Request:
    """Build a ``match`` request over several fields, scoring each document by its best field."""
    return {
        "kind": "multi_match",
        "field_names": fields,
        "query_text": text,
        "page_size": page_size,
    }


def fuzzy(fields: Sequence[str], text: str, page_size: int | None = None) -> Request:
    """Build a ``multi_match`` request that tolerates typos."""
    return multi_match(fields, text, page_size) | {"kind": "fuzzy"}


def free_text(text: str, page_size: int | None = None) -> Request:
    """Build a ``multi_match`` request over all root fields. Query operators in ``text`` are not parsed."""
    return {"kind": "query_string", "query_text": text, "page_size": page_size}


def must(clauses: Iterable[Clause], page_size: int | None = None) -> Request:
    """Build a request that requires every ``(field, text)`` clause to match and sums their scores."""
    clause_rows = [{"field_name": field, "query_text": text} for field, text in clauses]
    return {"kind": "must", "clauses": clause_rows, "page_size": page_size}


def nested(
    path: str, clauses: Iterable[Clause], page_size: int | None = None
) -> Request:
    """Build a request that requires a single person nested under ``path`` to match every clause."""
    return must(clauses, page_size) | {"kind": "nested", "field_name": path}


def request_table(spark: SparkSession, requests: Iterable[Request]) -> DataFrame:
    """Create a DataFrame of requests with a sequential ``request_id`` starting at 1."""
    schema = StructType.fromDDL(SCHEMAS["search_request"])
    rows = [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )

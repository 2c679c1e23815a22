"""Bulk request receivers: an HTTP search service client and a stub for dry runs."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from reeldex.functions.analyzer import DEFAULT_STEPS
from reeldex.retry import Backoff
from reeldex.schema import COLLECTION_NAME, DOCUMENT_SCHEMA, KEYWORD_FIELDS, TEXT_FIELDS

_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)

_ANALYZER_NAME = "ru_en"

# The search service's built-in token filters that correspond to our analyzer steps.
_TOKEN_FILTERS = {
    "english_stop": {"type": "stop", "stopwords": "_english_"},
    "english_stem": {"type": "stemmer", "language": "english"},
    "possessive": {"type": "stemmer", "language": "possessive_english"},
    "russian_stop": {"type": "stop", "stopwords": "_russian_"},
    "russian_stem": {"type": "stemmer", "language": "russian"},
}


def index_definition(steps: tuple[str, ...] = DEFAULT_STEPS) -> dict[str, Any]:
    """Build index settings and strict mappings that match our analyzer and document schema."""
    analyzer = {"type": "custom", "tokenizer": "standard", "filter": list(steps)}
    analysis = {"filter": _TOKEN_FILTERS, "analyzer": {_ANALYZER_NAME: analyzer}}
    return {
        "settings": {"refresh_interval": "1s", "analysis": analysis},
        "mappings": _object_mapping(DOCUMENT_SCHEMA, prefix=""),
    }


def _object_mapping(schema: StructType, prefix: str) -> dict[str, Any]:
    properties = {
        column.name: _mapping(prefix + column.name, column.dataType)
        for column in schema
    }
    return {"dynamic": "strict", "properties": properties}


def _mapping(path: str, data_type: DataType) -> dict[str, Any]:
    if isinstance(data_type, ArrayType):
        return _mapping(path, data_type.elementType)
    if isinstance(data_type, StructType):
        return {"type": "nested", **_object_mapping(data_type, f"{path}.")}
    if isinstance(data_type, DoubleType):
        return {"type": "float"}
    if path not in TEXT_FIELDS:
        return {"type": "keyword"}
    raw_field = (
        {"fields": {"raw": {"type": "keyword"}}}
        if f"{path}.raw" in KEYWORD_FIELDS
        else {}
    )
    return {"type": "text", "analyzer": _ANALYZER_NAME, **raw_field}


class RequestRejected(RuntimeError):
    """Raised when the service rejects a request with a non-retryable status."""

    def __init__(self, status: int, detail: str) -> None:
        super().__init__(status, detail)
        self.status = status


@dataclass(frozen=True)
class SearchService:
    """HTTP client for a search service. Use ``headers`` to pass credentials."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, body: str) -> dict[str, Any]:
        """Send one bulk request."""
        return json.loads(self._request("POST", "_bulk", body, "application/x-ndjson"))

    def ensure_index(
        self, name: str = COLLECTION_NAME, backoff: Backoff = Backoff(attempts=None)
    ) -> bool:
        """Create the index if it does not exist, and return whether it was created.

        By default, this retries indefinitely until the service is available.
        """

        def create_if_missing() -> bool:
            try:
                self._request("HEAD", name)
                return False
            except RequestRejected as error:
                if error.status != HTTPStatus.NOT_FOUND:
                    raise
            self._request("PUT", name, json.dumps(index_definition()))
            return True

        return backoff.call(create_if_missing)

    def _request(
        self,
        method: str,
        path: str,
        body: str = "",
        content_type: str = "application/json",
    ) -> bytes:
        headers = {"Content-Type": content_type, **self.headers}
        url = f"{self.url.rstrip('/')}/{path}"
        request = Request(url, body.encode() or None, headers, method=method)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.read()
        except HTTPError as error:
            if (
                error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
                or error.code in _RETRYABLE_STATUSES
            ):
                raise
            raise RequestRejected(
                error.code, error.read().decode(errors="replace")
            ) from error


class DryRunReceiver:
    """Simulates bulk delivery without calling a service or storing any data.

    Fails the first attempt of every request to exercise the retry logic, then rejects
    documents whose title exceeds ``longest_title`` characters.
    """

    def __init__(self, longest_title: int = 255) -> None:
        self.longest_title = longest_title
        self._dropped: str | None = None

    def __call__(self, body: str) -> dict[str, Any]:
        if body != self._dropped:
            self._dropped = body
            raise ConnectionError("The dry run drops every first attempt")
        documents = map(json.loads, body.split("\n")[1::2])
        return {"items": [{"index": self._answer(document)} for document in documents]}

    def _answer(self, document: dict[str, Any]) -> dict[str, Any]:
        if len(document["title"]) > self.longest_title:
            return {
                "status": 400,
                "error": f"title is longer than {self.longest_title} characters",
            }
        return {"status": 201}

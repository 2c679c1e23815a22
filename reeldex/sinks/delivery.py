"""Send documents from the executors to a search service in bulk requests."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reeldex.retry import Backoff
from reeldex.schema import COLLECTION_NAME
from reeldex.sinks.bulk_files import bulk_pairs

OUTCOME_SCHEMA = "id string, status int, error string, request_tag string"

# Takes the body of a bulk request and returns the parsed response, in which ``items`` holds one
# ``{"index": {"status": ..., "error": ...}}`` per document. A failed request raises OSError.
Receiver = Callable[[str], dict[str, Any]]


def is_accepted() -> Column:
    """Check whether an outcome row has a successful (2xx) status."""
    return col("status").between(200, 299)


@dataclass(frozen=True)
class Delivery:
    """A bulk indexing sink with a configurable destination, batch size and retry policy."""

    receiver: Receiver
    collection_name: str = COLLECTION_NAME
    batch_size: int = 100
    backoff: Backoff = Backoff()

    def send(self, documents: DataFrame) -> DataFrame:
        """Lazily send the documents and return one ``OUTCOME_SCHEMA`` row per document.

        Documents are sent each time the result is evaluated, so write it once and read it back.
        A retried task resends its documents, which is safe because indexing by ID is idempotent.
        The job fails if a request or item has no final response once retries are exhausted.
        """
        pairs = bulk_pairs(documents, self.collection_name)
        return pairs.mapInArrow(
            _make_partition_sender(self.receiver, self.batch_size, self.backoff),
            OUTCOME_SCHEMA,
        )


def _make_partition_sender(
    receiver: Receiver, batch_size: int, backoff: Backoff
) -> Callable:
    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        items = (item for batch in batches for item in batch.to_pylist())
        for request_number, request in enumerate(batched(items, batch_size)):
            results = _send_with_retries(
                [item["lines"] for item in request], receiver, backoff
            )
            yield pa.record_batch(
                {
                    "id": pa.array([item["id"] for item in request], pa.string()),
                    "status": pa.array(
                        [result["status"] for result in results], pa.int32()
                    ),
                    "error": pa.array(map(_error_message, results), pa.string()),
                    "request_tag": pa.array(
                        [f"{partition_id}-{request_number}"] * len(request)
                    ),
                }
            )

    return send_partition


def _send_with_retries(
    pairs: Sequence[str], receiver: Receiver, backoff: Backoff
) -> list[dict[str, Any]]:
    """Send a bulk request and return each item's final result, retrying items that fail with 429 or 5xx."""
    results: dict[int, dict[str, Any]] = {}

    def send_pending() -> None:
        pending_indices = [i for i in range(len(pairs)) if i not in results]
        response = receiver("".join(f"{pairs[i]}\n" for i in pending_indices))
        for i, item in zip(pending_indices, response["items"], strict=True):
            status = item["index"]["status"]
            if (
                status != HTTPStatus.TOO_MANY_REQUESTS
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                results[i] = item["index"]
        if len(results) < len(pairs):
            raise ConnectionError(
                f"The service could not take {len(pairs) - len(results)} items"
            )

    backoff.call(send_pending)
    return [results[i] for i in range(len(pairs))]


def _error_message(answer: dict[str, Any]) -> str | None:
    if 200 <= answer["status"] < 300:
        return None
    return str(answer.get("error") or f"refused with status {answer['status']}")

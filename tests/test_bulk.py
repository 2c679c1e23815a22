"""Tests for bulk file export, bulk request delivery and validation of submitted items."""

import io
import json
from collections import Counter
from urllib.error import HTTPError, URLError

import pytest

from reeldex.jobs.intake import Intake
from reeldex.jobs.publish import publish_incremental
from reeldex.operators.extract import (
    get_extract_rejects,
    build_extract_documents,
    parse_extract,
)
from reeldex.operators.validation import validate_items
from reeldex.plans import bulk, inputs
from reeldex.retry import Backoff
from reeldex.sinks.bulk_files import write_bulk_files
from reeldex.sinks.collection import Collection
from reeldex.sinks.delivery import Delivery
from reeldex.sinks.receivers import (
    DryRunReceiver,
    RequestRejected,
    SearchService,
    index_definition,
)
from reeldex.sources.bulk_files import read_bulk_files
from reeldex.sources.tables import read_table
from tests.support import assert_same_rows, by_id, make_df, collect_dicts

ACTION = '{"index": {"_index": "movies", "_id": "x"}}'


def test_each_bulk_file_is_a_complete_request(spark, small_dir, tmp_path):
    documents = inputs.documents(spark, small_dir)
    write_bulk_files(documents, str(tmp_path / "out"), documents_per_file=2)
    exported = {}
    for file in (tmp_path / "out").glob("part-*"):
        *lines, trailing_text = file.read_text(encoding="utf-8").split("\n")
        assert trailing_text == "" and len(lines) <= 4
        for action, body in zip(
            map(json.loads, lines[::2]), map(json.loads, lines[1::2]), strict=True
        ):
            assert action == {"index": {"_index": "movies", "_id": body["id"]}}
            exported[body["id"]] = body
    assert exported == by_id(documents)
    assert sorted(by_id(bulk.bulk_lines(spark, small_dir))) == sorted(exported)


def test_read_preserves_action_body_pairs_across_partitions(
    spark, odd_dir, tmp_path, configure
):
    documents = inputs.documents(spark, odd_dir)
    write_bulk_files(documents.coalesce(1), str(tmp_path / "out"))
    configure({"spark.sql.files.maxPartitionBytes": "1009"})
    loaded_df = read_bulk_files(spark, str(tmp_path / "out"))
    assert loaded_df.rdd.getNumPartitions() > 50
    assert_same_rows(
        collect_dicts(loaded_df.drop("index_name", "action_id")),
        collect_dicts(documents),
    )


def test_dry_run_reports_each_document_once(spark, sample_dir):
    results = by_id(bulk.bulk_delivery(spark, sample_dir))
    documents = by_id(inputs.load_base_documents(spark, sample_dir))
    expected = {
        key: 400 if len(row["title"]) > 255 else 201 for key, row in documents.items()
    }
    assert {key: row["status"] for key, row in results.items()} == expected
    assert all(
        (row["error"] is None) == (row["status"] == 201) for row in results.values()
    )
    assert max(Counter(row["request_tag"] for row in results.values()).values()) == 100


def test_retries_only_throttled_items(spark, small_dir):
    def accept_first_item_only(body: str) -> dict:
        item_count = body.count("\n") // 2
        assert item_count, "an empty request"
        statuses = [200 + item_count] + [429] * (item_count - 1)
        return {"items": [{"index": {"status": status}} for status in statuses]}

    delivery = Delivery(
        accept_first_item_only, batch_size=3, backoff=Backoff(first_wait=0)
    )
    results = delivery.send(inputs.documents(spark, small_dir).coalesce(1)).collect()
    assert [row.status for row in results] == [203, 202, 201, 202, 201]


def test_incremental_publish_resumes_from_last_successful_delivery(
    spark, small_dir, tmp_path
):
    collection = inputs.create_loaded_sync(spark, small_dir).collection

    def deliver(attempts: int = 2) -> None:
        publish_incremental(
            collection,
            Delivery(DryRunReceiver(), backoff=Backoff(attempts, 0)),
            str(tmp_path),
        )

    deliver()
    collection.upsert(collection.read().filter("id = 'f2'"))
    with pytest.raises(Exception, match="drops every first attempt"):
        deliver(attempts=1)
    deliver()
    deliver()
    delivered = Collection(spark, f"{tmp_path}/deliveries").history().collect()
    assert sorted(row.id for row in delivered) == ["f1", "f2", "f2", "f3", "f4", "f5"]


def test_backoff_grows_exponentially_up_to_max_delay(monkeypatch):
    delays = []
    monkeypatch.setattr("reeldex.retry.sleep", delays.append)

    def refuse_connection():
        raise ConnectionRefusedError

    with pytest.raises(ConnectionRefusedError):
        Backoff(attempts=10).call(refuse_connection)
    assert delays == pytest.approx([0.1, 0.2, 0.4, 0.8, 1.6, 3.2, 6.4, 10, 10])


def mock_responses(monkeypatch, *responses):
    """Patch urlopen to return or raise each response in order, and return the list of captured requests."""
    pending, requests = list(responses), []

    def urlopen(request, timeout):
        requests.append(request)
        if isinstance(response := pending.pop(0), Exception):
            raise response
        return io.BytesIO(response)

    monkeypatch.setattr("reeldex.sinks.receivers.urlopen", urlopen)
    return requests


def test_ensure_index_creates_index_only_if_missing(monkeypatch):
    service = SearchService("http://search.invalid/")
    backoff = Backoff(first_wait=0)
    requests = mock_responses(
        monkeypatch,
        URLError("starting"),
        HTTPError("", 404, "", None, None),
        b"{}",
        b"",
    )
    assert [
        service.ensure_index(backoff=backoff),
        service.ensure_index(backoff=backoff),
    ] == [True, False]
    assert [request.method for request in requests] == ["HEAD", "HEAD", "PUT", "HEAD"]
    assert requests[2].full_url == "http://search.invalid/movies"
    assert json.loads(requests[2].data) == index_definition()


def test_ensure_index_retries_indefinitely_by_default(monkeypatch):
    delays = []
    monkeypatch.setattr("reeldex.retry.sleep", delays.append)
    mock_responses(monkeypatch, *[URLError("starting")] * 2000, b"")
    assert SearchService("http://search.invalid").ensure_index() is False
    assert (len(delays), delays[-1]) == (2000, 10)


def test_retries_only_transient_http_errors(monkeypatch):
    mock_responses(
        monkeypatch,
        *(
            HTTPError("", code, "", None, io.BytesIO(b"why"))
            for code in (503, 429, 401)
        ),
    )
    with pytest.raises(RequestRejected, match="401.*why"):
        SearchService("http://search.invalid").ensure_index(
            backoff=Backoff(first_wait=0)
        )


def test_bulk_request_body_is_posted_unchanged(monkeypatch):
    requests = mock_responses(monkeypatch, b'{"items": []}')
    assert SearchService("http://search.invalid", {"X-Team": "films"})("ё\n") == {
        "items": []
    }
    assert (requests[0].full_url, requests[0].data) == (
        "http://search.invalid/_bulk",
        "ё\n".encode(),
    )
    assert requests[0].headers == {
        "Content-type": "application/x-ndjson",
        "X-team": "films",
    }


def test_index_definition_matches_schema():
    mappings = index_definition()["mappings"]
    fields = mappings["properties"]
    assert mappings["dynamic"] == fields["actors"]["dynamic"] == "strict"
    assert [
        fields[name]["type"]
        for name in ("id", "imdb_rating", "genres", "actors", "actors_names")
    ] == [
        "keyword",
        "float",
        "keyword",
        "nested",
        "text",
    ]
    assert fields["title"]["fields"] == {"raw": {"type": "keyword"}}
    assert fields["actors"]["properties"]["name"] == fields["description"]


def test_validation_reports_first_matching_rejection_reason(spark):
    # Synthetic, deliberately invalid bodies.
    expected = {
        '{"imdb_rating": "7.5", "genres": [null], "title": null}': None,
        '{"id": "x"} trailing': "malformed",
        '[{"id": "x"}]': "malformed",
        '{"title": 5, "year": null}': "unknown_field",
        '{"actors": [{"id": "p", "name": "n", "role": "actor"}]}': "unknown_field",
        '{"actors": {"role": "actor"}}': "bad_value",
        '{"imdb_rating": "1e1"}': "bad_value",
        '{"writers": [{"name": 5}]}': "bad_value",
    }
    items = make_df(spark, [(0, None, ACTION, body) for body in expected], "bulk_item")
    assert (
        dict(validate_items(items).select("body_line", "reason").collect()) == expected
    )
    assert {row.reason for row in validate_items(items, "series").collect()} == {
        "bad_action"
    }


def test_validation_parses_json_with_duplicate_keys_and_large_values(spark):
    # Synthetic edge-case bodies.
    long_title = "x" * 21_000_000
    expected = {
        '{"title": "a", "title": "bb"}': (None, 2, None),
        '{"title": "a", "title": 5}': ("bad_value", None, None),
        '{"extra": {"k": 1, "k": 2}}': ("unknown_field", None, None),
        f'{{"extra": {"[" * 2000}{"]" * 2000}}}': ("unknown_field", None, None),
        f'{{"title": "{long_title}"}}': (None, len(long_title), None),
        f'{{"imdb_rating": 7.5{"0" * 1200}}}': (None, None, 7.5),
        f'{{"imdb_rating": {"9" * 5000}}}': (None, None, float("inf")),
        '{"imdb_rating": NaN}': ("malformed", None, None),
        '{"title": "a", "title": "b"': ("malformed", None, None),
    }
    items = make_df(
        spark,
        [(item_id, None, ACTION, body) for item_id, body in enumerate(expected)],
        "bulk_item",
    )
    validated_df = validate_items(items).selectExpr(
        "item_id", "reason", "len(document.title)", "document.imdb_rating"
    )
    assert [row[1:] for row in sorted(validated_df.collect())] == list(
        expected.values()
    )


def test_duplicate_key_in_person_json_does_not_drop_person_or_film(spark):
    persons = '[{"id": "p", "name": "Ann", "role": "actor", "note": 1, "note": 2}, {"id": "q"}]'
    parsed_df = parse_extract(
        make_df(spark, [{"row_id": 1, "id": "f", "persons": persons}], "film_extract")
    )
    assert by_id(build_extract_documents(parsed_df))["f"]["actors_names"] == ["Ann"]
    assert get_extract_rejects(parsed_df).select("position", "reason").collect() == [
        (2, "incomplete")
    ]


def test_submission_load_is_idempotent(spark, odd_dir, tmp_path):
    store = Intake(spark, str(tmp_path))
    items = read_table(spark, odd_dir, "bulk_item")

    def get_row_counts() -> list[int]:
        return [
            table.history().count()
            for table in (store.documents, store.dead_letters, store.receipts)
        ]

    store.load(items)
    initial_counts = get_row_counts()
    store.load(items)
    assert get_row_counts() == initial_counts
    assert (
        initial_counts[1]
        == bulk.strict_schema_check(spark, odd_dir).filter("NOT accepted").count()
    )

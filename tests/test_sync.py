"""Tests for the sync job's cursor, failure handling and restarts."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from reeldex.functions.times import (
    cursor_from_text,
    cursor_to_text,
    parse_cursor,
    utc_iso,
)
from reeldex.plans.inputs import create_sync
from reeldex.retry import Backoff
from reeldex.sinks.delivery import Delivery
from reeldex.sinks.receivers import DryRunReceiver
from reeldex.sources.catalog import read_catalog
from tests.odd_catalog import CURSORS
from tests.small_catalog import TABLES
from tests.support import at, by_id, make_df


@pytest.fixture
def catalog(spark, small_dir):
    return read_catalog(spark, small_dir)


@pytest.fixture
def sync(spark, catalog, tmp_path):
    """Return a sync job that has completed its initial load, with the cursor at 2024-01-04."""
    job = create_sync(spark, str(tmp_path))
    job.run_cycle(catalog.changed_since)
    return job


def titles_by_id(sync) -> dict:
    return {
        film_id: row["title"] for film_id, row in by_id(sync.collection.read()).items()
    }


def test_initial_load_records_counts_and_saves_cursor_as_text(sync, tmp_path):
    (record,) = (
        json.loads(file.read_text())
        for file in (tmp_path / "state/cycles").rglob("*.json")
    )
    assert record["cursor_after"] == "2024-01-04T00:00:00.000000+00:00"
    assert [
        record[name] for name in ("fetched", "transformed", "loaded", "skipped_credits")
    ] == [5, 5, 5, 4]


def test_skipped_credits_are_logged(sync, catalog, caplog):
    sync.run_cycle(catalog.changed_since, reload=True)
    assert "Skipped 4 credits" in caplog.text and "'f4'" in caplog.text


def test_idle_cycle_writes_no_documents(sync, catalog, tmp_path):
    files = sorted((tmp_path / "movies").rglob("*"))
    cycle = sync.run_cycle(catalog.changed_since)
    assert (cycle.loaded, cycle.documents, cycle.cursor_after) == (
        0,
        5,
        cycle.cursor_before,
    )
    assert sorted((tmp_path / "movies").rglob("*")) == files


def test_service_sleeps_one_minute_between_cycles(sync, catalog, monkeypatch):
    sleep_calls = []
    monkeypatch.setattr("reeldex.jobs.sync.sleep", sleep_calls.append)
    sync.serve([catalog.changed_since] * 3)
    assert sleep_calls == [60, 60]


def test_invalid_cursor_triggers_full_load(sync, catalog):
    sync.progress.append(1, {"cycle": 1, "cursor_after": "yesterday"})
    cycle = sync.run_cycle(catalog.changed_since)
    assert (cycle.replaced, cycle.documents, sync.cursor) == (5, 5, at("2024-01-04"))


def test_cursor_does_not_advance_when_delivery_fails(spark, catalog, tmp_path):
    def make_sync(attempts: int):
        delivery = Delivery(
            DryRunReceiver(longest_title=10), backoff=Backoff(attempts, first_wait=0)
        )
        return create_sync(spark, str(tmp_path), delivery=delivery)

    with pytest.raises(Exception, match="drops every first attempt"):
        make_sync(attempts=1).run_cycle(catalog.changed_since)
    restarted = make_sync(attempts=2)
    assert restarted.cursor is None
    cycle = restarted.run_cycle(catalog.changed_since)
    assert (
        cycle.transformed,
        cycle.loaded,
        cycle.documents,
        len(titles_by_id(restarted)),
    ) == (5, 3, 5, 5)


def test_cursor_does_not_advance_on_retryable_item_errors(spark, catalog, tmp_path):
    def make_sync(status: int):
        def receiver(body: str) -> dict:
            return {"items": [{"index": {"status": status}}] * (body.count("\n") // 2)}

        return create_sync(
            spark,
            str(tmp_path),
            delivery=Delivery(receiver, backoff=Backoff(first_wait=0)),
        )

    unavailable = make_sync(503)
    recovered = make_sync(201)
    assert (
        unavailable.serve([catalog.changed_since]) == 1 and unavailable.cursor is None
    )
    assert (recovered.run_cycle(catalog.changed_since).loaded, recovered.cursor) == (
        5,
        at("2024-01-04"),
    )


def test_repeated_reloads_keep_storage_bounded_and_preserve_files_from_other_runs(
    spark, sync, catalog, tmp_path
):
    (previous_run_dir,) = (tmp_path / "movies/data").iterdir()
    service = create_sync(spark, str(tmp_path))
    assert service.serve([catalog.changed_since] * 6, pause_seconds=0, reload=True) == 0
    assert (
        previous_run_dir.exists()
        and len(list((tmp_path / "movies/data").iterdir())) <= 7
    )
    assert (
        len(titles_by_id(service)) == 5 and service.collection.history().count() == 10
    )


def test_python_and_spark_cursor_parsing_match(spark):
    texts = make_df(spark, [(text,) for text in CURSORS], "text string")
    spark_parsed = dict(
        texts.select("text", utc_iso(parse_cursor(col("text")))).collect()
    )
    assert spark_parsed == {
        text: cursor_to_text(cursor_from_text(text)) for text in CURSORS
    }
    assert (
        spark_parsed["2024-01-01T03:00:00+03:00"] == "2024-01-01T00:00:00.000000+00:00"
    )

"""Tests that streams restarted after a mid-batch failure produce the same results as uninterrupted ones."""

import pytest
from pyspark.errors import StreamingQueryException

from reeldex.jobs.changes import apply_edits
from reeldex.jobs.facts import FactStore
from reeldex.jobs.intake import Intake
from reeldex.plans import inputs, streams, streams_sql
from reeldex.sinks.journal import Journal
from reeldex.sources.catalog import read_catalog
from reeldex.streaming import runner
from reeldex.streaming.documents import CatalogEdits, FilmChanges, Submissions
from reeldex.streaming.monitoring import FeedMetrics
from reeldex.streaming.runner import Progress, follow
from tests.small_catalog import change, edit
from tests.support import assert_same_rows, at, by_id, make_df, collect_dicts, run_sql


def run_stream_with_rows(spark, job, rows, base_dir) -> None:
    """Append rows to the job's input directory and run it from its checkpoint until they are processed."""
    make_df(spark, rows, *job.feeds).write.mode("append").parquet(
        str(base_dir / "inbox")
    )
    follow(
        spark,
        job,
        str(base_dir / "inbox"),
        Progress(str(base_dir / "checkpoint"), None),
    ).awaitTermination()


@pytest.mark.parametrize(
    ("name", "first_table"),
    [
        ("stream_term_dictionary", "terms"),
        ("stream_genre_facet", "counts"),
        ("stream_dependent_edits", "facts"),
        ("stream_bulk_ingest", "dead_letters"),
        ("stream_sync_metrics", "metrics"),
        ("stream_search_alerts", "alerts"),
        ("sync_stream", "movies"),
        ("stream_catalog_sync", "movies"),
    ],
)
def test_restart_after_partial_batch_commit_is_idempotent(
    spark, odd_dir, monkeypatch, name, first_table
):
    original_append, failures = Journal.append, []

    def append_then_fail(journal, number, record):
        original_append(journal, number, record)
        if journal.folder.endswith(f"{first_table}/commits") and number == 2:
            failures.append(number)
            raise InterruptedError

    def follow_with_restart(*args):
        try:
            (query := follow(*args)).awaitTermination()
            return query
        except StreamingQueryException:
            return follow(*args)

    monkeypatch.setattr(Journal, "append", append_then_fail)
    monkeypatch.setattr(runner, "follow", follow_with_restart)
    result = collect_dicts(getattr(streams, name)(spark, odd_dir))
    assert len(failures) == 1
    assert_same_rows(result, run_sql(getattr(streams_sql, name.upper()), odd_dir))


def test_stale_and_duplicate_versions_are_not_written(spark, small_dir, tmp_path):
    collection = inputs.create_loaded_sync(spark, small_dir).collection
    job = FilmChanges(collection, lambda: read_catalog(spark, small_dir))
    latest = change(5, "f1", "2024-03-01", "Newest")
    run_stream_with_rows(spark, job, [latest], tmp_path)
    run_stream_with_rows(
        spark,
        job,
        [latest, change(9, "f1", "2024-02-01", "Older"), change(10, "f1", None)],
        tmp_path,
    )
    assert (by_id(collection.read())["f1"]["title"], collection.batches) == (
        "Newest",
        2,
    )


def test_redelivered_invalid_item_is_dead_lettered_once(spark, tmp_path):
    store = Intake(spark, str(tmp_path / "intake"))
    for _ in range(2):
        run_stream_with_rows(
            spark, Submissions(store), [(1, at("2024-07-01"), None, "{}")] * 2, tmp_path
        )
    assert store.dead_letters.history().select("item_id", "reason").collect() == [
        (1, "bad_action")
    ]


def test_metrics_include_late_rows_and_count_duplicates_only_as_deliveries(
    spark, tmp_path
):
    job = FeedMetrics(spark, str(tmp_path / "metrics"))
    for change_id, day in [
        (1, "2024-07-01"),
        (9, "2024-09-09"),
        (2, "2024-07-01"),
        (1, "2024-07-01"),
    ]:
        run_stream_with_rows(
            spark,
            job,
            [change(change_id, "f1", None) | {"arrived_at": at(day)}],
            tmp_path,
        )
    assert sorted(job.read().select("deliveries", "changes", "films").collect()) == [
        (1, 1, 1),
        (3, 2, 1),
    ]


def test_film_change_preserves_earlier_person_rename(spark, small_dir, tmp_path):
    job_args = inputs.create_loaded_sync(
        spark, small_dir
    ).collection, lambda: read_catalog(spark, small_dir)
    edits = [
        edit(1, "rename_person", person_id="p1", new_name="D. Camp"),
        edit(2, "add_credit", film_work_id="new", person_id="p1", role="director"),
    ]
    run_stream_with_rows(spark, CatalogEdits(*job_args), edits, tmp_path / "edits")
    changes = [
        change(1, "f1", "2024-03-01", "Second"),
        change(2, "new", "2024-03-01", "New"),
    ]
    run_stream_with_rows(spark, FilmChanges(*job_args), changes, tmp_path / "changes")
    stored = by_id(job_args[0].read())
    assert [
        (stored[key]["title"], stored[key]["directors_names"]) for key in ("f1", "new")
    ] == [
        ("Second", ["D. Camp"]),
        ("New", ["D. Camp"]),
    ]


def test_fact_lookup_returns_only_requested_films(spark, small_dir):
    collection = inputs.create_loaded_sync(spark, small_dir).collection
    edits = [
        edit(i, "add_genre", film_work_id=f"f{i}", genre_id="g1") for i in range(500)
    ]
    apply_edits(
        collection,
        read_catalog(spark, small_dir),
        make_df(spark, edits, "catalog_edit"),
    )
    assert (
        FactStore.of(collection)
        .about_films(make_df(spark, [("f2",)], "id string"))
        .count()
        == 1
    )


def test_polling_stream_stays_active(spark, tmp_path):
    store = Intake(spark, str(tmp_path / "intake"))
    (tmp_path / "inbox").mkdir()
    config = Progress(str(tmp_path / "checkpoint"), "200 milliseconds")
    query = follow(spark, Submissions(store), str(tmp_path / "inbox"), config)
    try:
        make_df(spark, [(1, at("2024-07-01"))], "bulk_item").write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        query.processAllAvailable()
        assert query.isActive and store.receipts.read().count() == 1
    finally:
        query.stop()
    assert Progress("anywhere").interval == "60 seconds"

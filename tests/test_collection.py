"""Tests for collection upserts, commits and compaction."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from reeldex.sinks.collection import Collection, SchemaMismatch
from reeldex.sinks.journal import Journal
from tests.support import make_df

SCHEMA = "id string, value bigint"


@pytest.fixture
def collection(spark, tmp_path):
    return Collection.create(spark, str(tmp_path), SCHEMA)


def upsert_values(
    collection: Collection, step: int | None = None, **values: int | None
) -> None:
    collection.upsert(make_df(collection.spark, values.items(), SCHEMA), step)


def content(collection: Collection) -> dict:
    rows = collection.read().collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_upsert_overwrites_matching_keys_and_keeps_other_rows(collection):
    assert content(collection) == {}
    upsert_values(collection, a=5, b=5)
    upsert_values(collection, a=1, c=1)
    assert content(collection) == {"a": 1, "b": 5, "c": 1}
    upsert_values(collection, c=None)
    assert content(collection) == {"a": 1, "b": 5, "c": None}


def test_older_version_does_not_overwrite_newer(spark, tmp_path):
    versioned = Collection.create(spark, str(tmp_path), SCHEMA, version=["value"])
    upsert_values(versioned, a=5, b=5, c=5)
    upsert_values(versioned, a=1, b=9, c=None)
    assert content(versioned) == {"a": 5, "b": 9, "c": 5}


def test_create_does_not_modify_existing_collection(collection):
    upsert_values(collection, a=1)
    reopened = Collection.create(
        collection.spark, collection.path, "other int", key=["other"]
    )
    assert reopened.read().columns == ["id", "value"]
    assert content(reopened) == {"a": 1}


def test_missing_collection_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Collection(spark, str(tmp_path / "nothing")).read()


@pytest.mark.parametrize(
    "schema", ["id string", "id string, value string", f"{SCHEMA}, year int"]
)
def test_upsert_rejects_mismatched_schema(collection, schema):
    with pytest.raises(SchemaMismatch):
        collection.upsert(make_df(collection.spark, [("a",)], schema))


def test_partial_write_is_not_committed(collection):
    upsert_values(collection, a=1)
    failing_col = when(col("id") == 99, raise_error("disk full")).otherwise(col("id"))
    df = collection.spark.range(0, 100, 1, 4).select(
        col("id").cast("string"), failing_col.alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        collection.upsert(df)
    assert (content(collection), collection.batches) == ({"a": 1}, 1)


def test_replayed_step_is_applied_once(collection):
    for step in (0, 1, 1, 0):
        collection.add(
            make_df(collection.spark, [("a", 2), (f"only{step}", 1)], SCHEMA), step
        )
    upsert_values(collection, step=1, a=100)
    assert content(collection) == {"a": 4, "only0": 1, "only1": 1}


def test_read_snapshot_is_isolated_from_upserts_and_compaction(collection):
    upsert_values(collection, a=1)
    upsert_values(collection, b=1)
    snapshot_df = collection.read()
    upsert_values(collection, a=2)
    collection.compact()
    assert dict(snapshot_df.collect()) == {"a": 1, "b": 1}
    assert sorted(collection.history().collect()) == [("a", 2, 2), ("b", 1, 1)]


def test_interrupted_compaction_loses_no_data(collection, monkeypatch):
    upsert_values(collection, a=1, b=1)
    upsert_values(collection, a=2)

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(collection.journal, "append", interrupt)
    with pytest.raises(InterruptedError):
        collection.compact()
    assert content(Collection(collection.spark, collection.path)) == {"a": 2, "b": 1}


def test_small_batches_are_compacted_without_rewriting_large_batch(collection):
    collection.max_folders = 3
    initial_values = {f"k{i}": 0 for i in range(20)}
    upsert_values(collection, **initial_values)
    large_batch_files = set(collection.history().inputFiles())
    for value in range(1, 6):
        upsert_values(collection, k0=value)
    files = set(collection.history().inputFiles())
    assert large_batch_files <= files
    assert len({file.rsplit("/", 1)[0] for file in files}) <= 3
    assert content(collection) == initial_values | {"k0": 5}


def test_journal_rejects_duplicate_sequence_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for sequence_number in (999, 10_000, 2):
        journal.append(sequence_number, {"text": f"запись {sequence_number}"})
    with pytest.raises(FileExistsError):
        journal.append(10_000, {"text": "again"})
    assert journal.last() == {"text": "запись 10000"}

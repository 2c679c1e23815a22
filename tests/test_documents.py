"""Tests for documents and rejected records against hand-computed expected values."""

import json

from reeldex.plans import inputs, quality, quality_sql, stages
from reeldex.sources.tables import SCHEMAS
from tests.support import assert_same_rows, at, by_id, make_df, collect_dicts, run_sql


def test_deduplicates_links_and_keeps_distinct_persons_with_same_name(spark, small_dir):
    assert by_id(inputs.documents(spark, small_dir))["f1"] == {
        "id": "f1",
        "imdb_rating": 8.6,
        "genres": ["Comedy", "Sci-Fi"],
        "title": "Summer Camp",
        "description": "the camping trips",
        "directors": [{"id": "p1", "name": "Dravo Camp"}],
        "actors": [
            {"id": "p1", "name": "Dravo Camp"},
            {"id": "p2", "name": "Dravo Camp"},
        ],
        "writers": [],
        "directors_names": ["Dravo Camp"],
        "actors_names": ["Dravo Camp", "Dravo Camp"],
        "writers_names": [],
    }


def test_missing_values_get_defaults_and_whitespace_is_preserved(spark, small_dir):
    documents = by_id(inputs.documents(spark, small_dir))
    defaulted_doc = documents["f2"]
    blank_doc = documents["f4"]
    assert (
        defaulted_doc["title"],
        defaulted_doc["description"],
        defaulted_doc["imdb_rating"],
    ) == ("Untitled", "", 0)
    assert (
        defaulted_doc["genres"]
        == defaulted_doc["directors"]
        == defaulted_doc["directors_names"]
        == []
    )
    assert documents["f3"]["title"] == "Untitled"
    assert (
        blank_doc["title"],
        blank_doc["genres"],
        blank_doc["actors"],
        blank_doc["writers_names"],
    ) == (" ", [], [], [""])
    assert "f6" not in documents


def test_credit_rejects_include_reason(spark, small_dir):
    rejects = quality.credit_rejects(spark, small_dir).collect()
    assert {(row.person_id, row.role): row.reason for row in rejects} == {
        ("p4", "actor"): "incomplete",
        ("p3", None): "incomplete",
        ("p3", "producer"): "unknown_role",
        ("p5", "Actor"): "unknown_role",
    }


def test_extract_rejects_include_position_reason_and_payload(spark, odd_dir):
    rejects = collect_dicts(quality.extract_rejects(spark, odd_dir))
    payloads = [(row["reason"], json.loads(row.pop("payload"))) for row in rejects]
    assert_same_rows(rejects, run_sql(quality_sql.EXTRACT_REJECT_REASONS, odd_dir))
    assert all(
        isinstance(payload, dict) != (reason == "malformed")
        for reason, payload in payloads
    )
    assert ("unknown_role", {"id": "a", "name": "B", "role": "Actor"}) in payloads


def test_quarantine_combines_both_reject_types(spark, odd_dir):
    quarantined_rows = collect_dicts(quality.quarantine(spark, odd_dir))
    assert all(row.pop("payload") for row in quarantined_rows)
    assert_same_rows(quarantined_rows, run_sql(quality_sql.QUARANTINE_REASONS, odd_dir))


def test_json_bodies_match_documents(spark, small_dir):
    bodies = {
        row.id: json.loads(row.body)
        for row in stages.documents_as_json(spark, small_dir).collect()
    }
    assert bodies == by_id(inputs.documents(spark, small_dir))


def test_profiles_count_rows_and_nulls(spark, small_dir):
    source_profile = stages.profile_tables(spark, small_dir).collect()
    assert len(source_profile) == 16
    assert ("film_work", "modified", "timestamp", 6, 1) in source_profile
    collection_profile = stages.profile_new_collection(spark, small_dir).collect()
    assert {row.row_count for row in collection_profile} == {5}
    assert [row.column_name for row in collection_profile if row.null_count] == [
        "change_id"
    ]


def test_numeric_ids_are_cast_to_strings(spark, tmp_path):
    numeric_id_tables = {
        "film_work": [{"id": 7, "modified": at("2024-01-01")}],
        "person": [(10, "Ann"), (9, "Bo")],
        "person_film_work": [(7, 9, "actor"), (7, 10, "actor")],
        "genre": [],
        "genre_film_work": [],
    }
    for name, rows in numeric_id_tables.items():
        df = make_df(spark, rows, SCHEMAS[name].replace("id string", "id bigint"))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    document = by_id(inputs.documents(spark, str(tmp_path)))["7"]
    assert [actor["id"] for actor in document["actors"]] == ["10", "9"]
    assert sorted(
        row.id for row in stages.source_ids(spark, str(tmp_path)).collect()
    ) == ["10", "7", "9"]

"""Tests that each pipeline stage affects only the records designed to trigger it."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from reeldex.workspace import save_table
from tests.llm.corpora import random_text
from tests.support import make_df, collect_dicts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    # Synthetic documents with an injected footer, a repeated passage and a near-duplicate.
    clean_texts = {i: random_text(i, 200) for i in range(20)} | {
        None: random_text(50, 40_000)
    }
    passage = random_text(60, 55)
    texts = clean_texts | {
        i: f"{clean_texts[i]}\nAll rights reserved" for i in range(10)
    }
    texts |= {
        10: f"{clean_texts[10]} {passage}",
        11: f"{passage} {clean_texts[11]}",
        20: clean_texts[12].upper(),
    }
    texts |= {21: None, 22: "12 34", 23: "all rights reserved", 24: passage}
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 2}") if doc_id else (doc_id, text)
        for doc_id, text in texts.items()
    ]
    docs = make_df(spark, [*rows, rows[13]], SCHEMA).withColumns(
        {"score": lit("own"), "kept": lit("own")}
    )

    dropped_ids, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row["doc_id"] for row in collect_dicts(docs)}
        docs = save_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        dropped_ids[name] = input_ids - {row["doc_id"] for row in collect_dicts(docs)}
        assert docs.columns == columns
    assert list(dropped_ids.values()) == [{21, 22}, {23}, {20}, {24}]
    actual = collect_dicts(docs)
    assert {row["doc_id"]: row["text"] for row in actual} == clean_texts | {
        10: texts[10]
    } and len(actual) == len(clean_texts)
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == row["kept"] == "own"
        for row in actual
    )
    assert {
        row["doc_id"]
        for row in collect_dicts(corpus_pipeline.pack(spark, docs, str(tmp_path)))
    } == set(clean_texts)


@pytest.mark.parametrize(
    "rows", [[], [(1, "A text without a label", None, None, None)]]
)
def test_runs_without_training_data(spark, tmp_path, rows):
    make_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)

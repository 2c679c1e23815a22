"""Tests for line-level deduplication against hand-computed results."""

from reeldex.llm import plans, plans_sql
from reeldex.llm.line_dedup import drop_common_lines
from tests.llm.corpora import corpus, collect_results, run_sql
from tests.support import assert_same_rows, collect_dicts

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(spark):
    rows = [
        (1, "Menu é\nfirst\n\nMENU é"),
        (2, "\t menu é\r\nsecond\n"),
        (3, "\x0b\x0cmenu é"),
        (4, "menu É\nmenu  é\n menu é\n"),
        (5, "own\nown\nown"),
        (6, None),
        (7, ""),
    ]
    assert collect_results(
        drop_common_lines(corpus(spark, rows, "N_LINES"), min_documents=3), *COLUMNS
    ) == [
        (1, "first\n", 4, 2),
        (2, "second\n", 3, 1),
        (3, "", 1, 1),
        (4, rows[3][1], 4, 0),
        (5, "own\nown\nown", 3, 0),
        (6, "", 1, 0),
        (7, "", 1, 0),
    ]


def test_document_frequency_counts_duplicates_once_and_includes_null_ids(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "b\nc")]
    assert collect_results(
        drop_common_lines(corpus(spark, rows), min_documents=2), *COLUMNS
    ) == [
        (1, "a", 2, 1),
        (1, "a", 2, 1),
        (None, "c", 2, 1),
    ]


def test_large_document_is_split_once_with_downstream_filter(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    rows = [(1, "\nfooter\n".join(unique_lines)), (2, "footer")]
    cleaned_df = drop_common_lines(corpus(spark, rows), min_documents=2).filter(
        "text != 'unwanted'"
    )
    assert collect_results(cleaned_df, *COLUMNS) == [
        (1, "\n".join(unique_lines), 199_999, 99_999),
        (2, "", 1, 1),
    ]


def test_empty_input(spark):
    assert collect_results(drop_common_lines(corpus(spark, [])), *COLUMNS) == []


def test_plan_matches_reference_sql(spark, sample_dir):
    actual = collect_dicts(plans.common_lines(spark, sample_dir))
    assert_same_rows(actual, run_sql(plans_sql.COMMON_LINES, sample_dir))

"""Tests for exact deduplication against a reference that groups by normalised text."""

import pytest

from reeldex.llm import plans, plans_sql
from reeldex.llm.corpus import Corpus
from reeldex.llm.exact_dedup import (
    HASH_BASE,
    MERSENNE_PRIME,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    collect_results,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, collect_dicts

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join(split_words(text)), []).append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (member_id, min(group)[1], len(group), member_id == min(group)[1])
        for group in groups.values()
        for _, member_id in group
    )


def test_edge_case_long_and_heavily_duplicated_texts(spark):
    long_text = random_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Ab",
        " A b",
        "a b",
        long_text,
        long_text.replace(" ", "\n "),
        long_text + "x",
        *["hot one"] * 200,
    ]
    rows = list(enumerate(texts))
    assert collect_results(
        mark_exact_duplicates(corpus(spark, rows, "KEPT", "keep_id")), *COLUMNS
    ) == expected(rows)


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    texts = ["abcd", "ab cd", "abcdabcd", "abcd abcd", "abcdabce", "", None, "\x00"]
    rows = list(enumerate(texts))
    assert collect_results(
        mark_exact_duplicates(corpus(spark, rows), chunk_bytes=4, modulus=2), *COLUMNS
    ) == expected(rows)


@pytest.mark.parametrize("chunk_bytes", [7, 4096])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    text = random_text(2, 300) + "é😀"
    full_hash = sum(
        byte * pow(HASH_BASE, exponent, MERSENNE_PRIME)
        for exponent, byte in enumerate(text.encode()[::-1])
    )
    texts = Corpus(corpus(spark, [(1, text)]), "doc_id", "text").texts
    combined_hash = compute_fingerprints(
        texts, None, chunk_bytes, MERSENNE_PRIME
    ).first()["fingerprint"]
    assert combined_hash == full_hash % MERSENNE_PRIME


def test_duplicate_rows_and_null_ids(spark):
    rows = [(1, "x"), (1, "x"), (None, "x"), (1, "y"), (None, "z")]
    assert collect_results(mark_exact_duplicates(corpus(spark, rows)), *COLUMNS) == [
        (1, 1, 1, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]


def test_empty_input(spark):
    assert collect_results(mark_exact_duplicates(corpus(spark, [])), *COLUMNS) == []


def test_plan_matches_reference_sql(spark, sample_dir):
    actual = collect_dicts(plans.exact_copies(spark, sample_dir))
    assert_same_rows(actual, run_sql(plans_sql.EXACT_COPIES, sample_dir))

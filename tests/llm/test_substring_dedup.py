"""Tests for substring deduplication and its FM-index against a brute-force sliding-window reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeldex.llm import plans, plans_sql
from reeldex.llm.fm_index import FMIndex, WaveletTree
from reeldex.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    collect_results,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, collect_dicts


def expected(rows, window):
    seen = set()
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, texts, window, **kwargs):
    rows = list(enumerate(texts))
    cleaned_df = drop_repeated_passages(
        corpus(spark, rows, "Removed"), window=window, **kwargs
    )
    actual = collect_results(cleaned_df, "doc_id", "n_words", "n_removed", "text")
    assert [(*row[:3], split_words(row[3])) for row in actual] == list(
        expected(rows, window)
    )


def test_wavelet_tree_ranks_are_correct_and_size_is_near_entropy():
    sequence = np.unique(
        np.random.default_rng(0).zipf(1.5, 20_000), return_inverse=True
    )[1]
    tree = WaveletTree(sequence)
    query_symbols = sequence[::100]
    bounds = np.random.default_rng(1).integers(
        0, len(sequence) + 1, (2, len(query_symbols))
    )
    expected_ranks = [
        [
            np.sum(sequence[:bound] == symbol)
            for symbol, bound in zip(query_symbols, row)
        ]
        for row in bounds
    ]
    assert tree.rank(query_symbols, bounds).tolist() == expected_ranks
    probs = np.bincount(sequence) / len(sequence)
    assert (
        8 * tree.bits.nbytes / len(sequence)
        < 2 - probs @ np.log2(probs)
        < np.log2(len(probs))
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_matching_statistics_are_the_longest_earlier_matches(passages, min_length):
    symbols = np.unique(list("".join(passages)), return_inverse=True)[1]
    index_args = (
        symbols,
        np.arange(len(symbols)),
        np.array([len(passage) for passage in passages]),
    )
    text, expected_lengths = "|".join(passages), []
    for end in (i + 1 for i, char in enumerate(text) if char != "|"):
        starts = range(text.rfind("|", 0, end) + 1, end - min_length + 1)
        expected_lengths.append(
            max(
                (end - start for start in starts if text.find(text[start:end]) < start),
                default=0,
            )
        )
    assert (
        FMIndex(*index_args).matching_statistics(*index_args, min_length).tolist()
        == expected_lengths
    )


def test_edge_case_long_periodic_and_heavily_duplicated_texts(spark):
    shared_passage = random_text(0, 30)
    long_text = random_text(1, 50_000)
    with_passage = [
        f"{random_text(seed, seed % 30)}\n{shared_passage} {random_text(-seed - 999, 9)}"
        for seed in range(2, 400)
    ]
    near_matches = [" ".join(shared_passage.split()[:19]), shared_passage.upper()]
    periodic = ["la " * 5000, "do " * 21, "p q r s t " * 5]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *with_passage,
            *near_matches,
            f"{long_text} x {long_text}",
            *periodic,
        ],
        20,
    )


@pytest.mark.parametrize(
    "window, vocabulary, hot_anchor", [(1, 900, 3), (5, 4, 10_000), (12, 2, 40)]
)
def test_small_shards_and_dense_repeats(spark, window, vocabulary, hot_anchor):
    texts = [random_text(seed, seed, vocabulary) for seed in range(60)]
    assert_matches_brute_force(
        spark, texts, window, shard_bytes=600, hot_anchor=hot_anchor
    )


def test_preserves_whitespace_and_handles_duplicate_rows_and_null_ids(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, " x\ny a\tb c\nz  a b")]
    cleaned_df = drop_repeated_passages(corpus(spark, rows), window=3)
    assert collect_results(cleaned_df, "doc_id", "text", "removed") == [
        (1, "a b c", []),
        (1, "a b c", []),
        (2, " x\ny z  a b", [{"start": 2, "end": 5}]),
        (None, "", [{"start": 0, "end": 3}]),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_input_and_null_text(spark, texts):
    assert_matches_brute_force(spark, texts, 20)


def test_plan_matches_reference_sql(spark, sample_dir):
    actual = collect_dicts(plans.repeated_passages(spark, sample_dir))
    assert_same_rows(actual, run_sql(plans_sql.REPEATED_PASSAGES, sample_dir))

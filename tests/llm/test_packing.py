"""Tests that sequence packing preserves each document's token IDs and the source mixture."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeldex.llm import plans
from reeldex.llm.mixture import MixtureSchedule
from reeldex.llm.packing import assemble_sequences, pack_documents
from reeldex.llm.token_ids import CachingTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, random_text, sample_documents
from tests.support import make_df, collect_dicts

TOKENIZER_FILE = plans.tokenizer_file(plans.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_FILE))
CACHING_TOKENIZER = CachingTokenizer(TOKENIZER_FILE.read_text())
TEXT_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85  　'.,<|1aé😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def packed(spark, rows, **kwargs):
    docs = corpus(spark, rows, "queue", "ids", "start", more=", source string")
    return pack_documents(docs, TOKENIZER_FILE, end_id=1, **kwargs)


def group_contiguous_pieces(pieces, group_col, offset_col):
    """Group pieces by `group_col`, asserting that offsets within each group are contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous["length"] for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return groups


def assert_only_last_window_is_partial(pieces, window):
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    *full_lengths, last_length = (
        sum(piece["length"] for piece in sequences[i]) for i in range(len(sequences))
    )
    assert set(full_lengths) == {window} and 0 < last_length <= window


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_caching_tokenizer_matches_reference(texts):
    ids, offsets = CACHING_TOKENIZER.encode(pa.array(texts))
    assert [[*token_ids, 1] for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text) for text in texts
    ]


def test_alphabetic_word_merges_match_reference():
    tokens = [
        REFERENCE_TOKENIZER.decode([token_id]).strip()
        for token_id in range(REFERENCE_TOKENIZER.get_vocab_size())
    ]
    words = (
        np.random.default_rng(0)
        .permutation([token for token in tokens if token.isalpha()])
        .tolist()
    )
    text = " ".join([*words, *map("".join, zip(words, words[1:]))])
    assert [*CACHING_TOKENIZER.encode(pa.array([text]))[0], 1] == reference_token_ids(
        text
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = plans.tokenizer_file("word_bpe_49k.json").read_text()
    text = "Two  Words, it's said."
    ids, _ = CachingTokenizer(tokenizer_json).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 400), st.floats(0.01, 9)), max_size=6),
    st.integers(1, 20),
)
def test_allocations_fill_windows_and_drain_all_queues(queues, window):
    lengths, weights = zip((1, 1.0), *queues)
    mixture = MixtureSchedule(lengths, weights)
    span = 7 * window
    allocations = np.vstack(
        [
            mixture.grants(start, start + span, window)
            for start in range(0, sum(lengths), span)
        ]
    )
    assert allocations.min() >= 0 and set(allocations.sum(axis=1)[:-1]) <= {window}
    assert tuple(allocations.sum(axis=0)) == lengths


def test_deficits_carry_across_windows_and_spans():
    # The last queue's target is 0.01 tokens per window, less than one token over an entire span.
    lengths = [6000, 3990, 10]
    mixture = MixtureSchedule(lengths, lengths)
    allocations = np.vstack(
        [mixture.grants(start, start + 50, 10) for start in range(0, 10_000, 50)]
    )
    cumulative_targets = np.outer(np.arange(1, 1001), lengths) / 1000
    assert np.abs(allocations.cumsum(axis=0) - cumulative_targets).max() < 1


def test_preserves_all_tokens_of_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 20_000),
        " " + "x" * 200_000,
        *(random_text(seed, seed) for seed in range(100)),
    ]
    rows = [
        (i, text, [None, "a", "a", "b", "c"][i % 5]) for i, text in enumerate(texts)
    ]
    pieces = collect_dicts(
        packed(spark, rows, window=256, windows_per_task=5, max_queues=2)
    )
    assert_only_last_window_is_partial(pieces, 256)
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(
            b"".join(piece["ids"] for piece in pieces_by_doc[doc_id]), "<u4"
        ).tolist()
        assert ids == reference_token_ids(text) and {
            piece["doc_tokens"] for piece in pieces_by_doc[doc_id]
        } == {len(ids)}


def test_windows_match_target_proportions_until_a_source_is_exhausted(spark):
    rows = [(i, " the" * 99, "code" if i < 30 else "web") for i in range(100)]
    pieces = collect_dicts(
        packed(
            spark, rows, window=100, windows_per_task=3, weights={"code": 3, None: 1}
        )
    )
    code_token_counts = np.zeros(100, int)
    for piece in pieces:
        code_token_counts[piece["sequence_id"]] += piece["length"] * (
            piece["source"] == "code"
        )
    assert code_token_counts.tolist() == [75] * 40 + [0] * 60


def tokens_by_window(pieces, sources):
    counts = np.zeros(
        (1 + max(piece["sequence_id"] for piece in pieces), len(sources)), int
    )
    for piece in pieces:
        counts[piece["sequence_id"], sources.index(piece["source"])] += piece["length"]
    return counts


def test_mixes_hundreds_of_sorted_sources_proportionally(spark):
    # The last source holds about a third of the tokens in a single document.
    sizes = {
        None: [90],
        **{f"s{i:03}": [20 + i % 7 * 10, 30] for i in range(300)},
        "tome": [12_000],
    }
    texts = [
        (random_text(size, size // 3), source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows = [(i, *row) for i, row in enumerate(texts)]
    docs = make_df(spark, rows, "doc_id long, text string, source string")
    pieces = collect_dicts(
        pack_documents(docs, TOKENIZER_FILE, end_id=1, window=1024, windows_per_task=8)
    )
    assert_only_last_window_is_partial(pieces, 1024)
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text, _ in rows:
        assert (
            b"".join(piece["ids"] for piece in pieces_by_doc[doc_id])
            == np.array(reference_token_ids(text), "<u4").tobytes()
        )
    counts = tokens_by_window(pieces, list(sizes))
    deviation = counts - np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    assert np.abs(deviation).max() < 2 and np.abs(deviation.cumsum(axis=0)).max() < 2


def test_unweighted_sources_split_default_weight_by_token_count(spark):
    sources = ["code"] * 10 + ["a"] * 6 + ["b"] * 3 + [None]
    rows = [(i, " the" * 99, source) for i, source in enumerate(sources)]
    pieces = collect_dicts(
        packed(
            spark, rows, window=100, windows_per_task=3, weights={"code": 1, None: 1}
        )
    )
    assert (
        tokens_by_window(pieces, ["code", "a", "b", None]).tolist()
        == [[50, 30, 15, 5]] * 20
    )


@pytest.mark.parametrize("n_rows, last", [(5, 2), (7, 8)])
def test_duplicate_rows_null_ids_and_padding(spark, n_rows, last):
    pieces_df = packed(spark, [(None, "a", "s")] * n_rows, window=8)
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, window=8)
        .orderBy("sequence_id")
        .collect()
    )
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    assert ids == [
        reference_token_ids("a") * 4,
        (reference_token_ids("a") * (n_rows - 4) + [7] * 8)[:last],
    ]


def test_empty_input(spark):
    assert packed(spark, []).count() == 0


def test_plan_packs_every_token(spark, sample_dir):
    pieces = collect_dicts(plans.packed_pieces(spark, sample_dir))
    assert_only_last_window_is_partial(pieces, 2048)
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc in sample_documents(sample_dir):
        ids, doc_pieces = (
            np.array(reference_token_ids(doc["text"]), "<u4"),
            pieces_by_doc[doc["doc_id"]],
        )
        chunks = np.split(ids, [piece["start"] for piece in doc_pieces[1:]])
        assert [(piece["length"], piece["ids_crc32"]) for piece in doc_pieces] == [
            (len(chunk), crc32(chunk)) for chunk in chunks
        ]

"""Tests for the lattice tokenizer: parity with SentencePiece and encode/decode round trips."""

import random
import re

import pytest
from sentencepiece import SentencePieceProcessor

from reeldex.llm import plans
from reeldex.llm.piece_lattice import decode, encode, encode_words
from reeldex.llm.piece_model import PieceModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    sort_rows,
    random_text,
    collect_results,
    sample_documents,
)
from tests.support import by_id, make_df

MODEL_FILE = plans.tokenizer_file(plans.PIECE_MODEL)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(MODEL_FILE)


def generate_edge_case_texts(model):
    """Generate texts with concatenated pieces, repeated pieces and out-of-vocabulary characters."""
    rng = random.Random(0)
    pieces = model.pieces["piece"].to_pylist()
    fragments = [*pieces, *pieces[:300] * 50, *"\n\t\x00𓀀🫠 =-.a" * 1000]
    samples = [rng.choices(fragments, k=12) for _ in range(1500)]
    texts = [
        "".join(fragment * rng.choice([1, 1, 2, 3]) for fragment in sample)
        for sample in samples
    ]
    return [*texts, *(f"a{char * length}b" for char in " =-x." for length in range(70))]


def test_bpe_merges_match_sentencepiece(spark, model):
    texts = generate_edge_case_texts(model)
    reference = SentencePieceProcessor(model_file=str(MODEL_FILE))
    actual = collect_results(
        encode(corpus(spark, enumerate(texts), "IDS"), model, head_words=500),
        "doc_id",
        "ids",
    )
    assert actual == list(enumerate(reference.encode(texts)))


def test_unigram_path_scores_match_sentencepiece(spark, model, tmp_path):
    # Reuse the same pieces and scores, patching the serialised model type from BPE to unigram.
    path = tmp_path / "unigram.model"
    proto = MODEL_FILE.read_bytes()
    path.write_bytes(
        proto.replace(b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01")
    )
    unigram = PieceModel.load(path)
    reference = SentencePieceProcessor(model_file=str(path))
    rng = random.Random(1)
    subwords = [
        piece for piece in model.pieces["piece"].to_pylist()[:900] if piece.isalpha()
    ]
    texts = ["".join(rng.choices(subwords, k=5)) for _ in range(300)]
    actual = [
        ids
        for _, ids in collect_results(
            encode(corpus(spark, enumerate(texts)), unigram), "doc_id", "ids"
        )
    ]
    assert not unigram.is_bpe and reference.decode(actual) == texts
    assert [sum(reference.get_score(ids)) for ids in actual] == [
        sum(reference.get_score(ids)) for ids in reference.encode(texts)
    ]


@pytest.mark.parametrize("head_words", [0, 1000])
def test_edge_case_long_and_duplicate_rows_round_trip(spark, model, head_words):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 50_000),
        "x" * 300_000,
        "x" + "оно" * 2000,
    ]
    rows = [*enumerate(texts), (4, "a"), (4, "another"), (None, "no id")]
    decoded_df = decode(
        encode(corpus(spark, rows), model, head_words=head_words), model
    )
    assert collect_results(decoded_df, "doc_id", "decoded") == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_long_words_match_sentencepiece(spark, model):
    # Synthetic long words, including horizontal rules, whitespace runs and a DNA-like sequence.
    runs = [
        "=" * 600,
        "-" * 600,
        " " * 700,
        "оно" * 400,
        "".join(random.Random(2).choices("acgt", k=5000)),
    ]
    texts = [
        *runs,
        *(f"see{run}here {run}" for run in runs),
        *("=" * length for length in range(510, 515)),
    ]
    actual = collect_results(
        encode(corpus(spark, enumerate(texts)), model), "doc_id", "ids"
    )
    assert actual == list(
        enumerate(SentencePieceProcessor(model_file=str(MODEL_FILE)).encode(texts))
    )


def test_long_word_preserves_literal_whitespace_markers(spark, model):
    word = f"▁{'=' * 600}▁▁ a▁"
    ids = encode_words(make_df(spark, [(word,)], "word string"), model).first()["ids"]
    assert b"".join(model.surfaces.take(ids).tolist()).decode() == word


def test_invalid_utf8_is_read_as_replacement_character(spark, model):
    # Deliberately malformed UTF-8 byte sequences.
    malformed = [b"\x80\x80the other", b"cut of\xc3", b"in\xffside the words"]
    raw_df = make_df(spark, list(enumerate(malformed)), "doc_id long, text binary")
    reference = SentencePieceProcessor(model_file=str(MODEL_FILE))
    encoded_df = encode(raw_df.withColumn("text", raw_df["text"].cast("string")), model)
    actual = sorted(map(tuple, encoded_df.select("doc_id", "ids").collect()))
    assert actual == list(
        enumerate(
            reference.encode([text.decode(errors="replace") for text in malformed])
        )
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    rows = [
        (0, None),
        (1, [1, None, -5, 99_999, 2]),
        (2, [model.byte_ids[0xFF], model.byte_ids[0x41]]),
    ]
    decoded = by_id(decode(make_df(spark, rows, "id int, ids array<int>"), model))
    assert [decoded[i]["decoded"] for i in range(3)] == ["", "", "�A"]


def test_edges_are_never_shuffled(spark, model):
    plan = (
        encode_words(make_df(spark, [("one",)], "word string"), model)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange hashpartitioning") == 1


def test_substring_broadcast_join_uses_single_hash_key(spark, model):
    plan = (
        encode_words(make_df(spark, [("one",)], "word string"), model)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert re.search(
        r"BroadcastHashJoin \[xxhash64\(piece#\d+, 42\)\]", plan.toString()
    )


def test_small_and_large_lattices_match_sentencepiece(spark, model):
    # Synthetic words of every length around the limit where a path no longer fits in a single integer.
    runs = ["thereinandonthe" * 5, "a" * 70, "zq" * 35, "оно" * 24]
    texts = [run[:length] for run in runs for length in range(1, 70)]
    words_df = make_df(
        spark, [(model.prefix + text,) for text in set(texts)], "word string"
    )
    reference = SentencePieceProcessor(model_file=str(MODEL_FILE))
    assert dict(encode_words(words_df, model).collect()) == {
        model.prefix + text: reference.encode(text) for text in texts
    }


def test_empty_input(spark, model):
    assert (
        collect_results(decode(encode(corpus(spark, []), model), model), "doc_id") == []
    )


def test_plan_matches_sentencepiece(spark, sample_dir):
    reference = SentencePieceProcessor(model_file=str(MODEL_FILE))
    actual = by_id(plans.sentence_pieces(spark, sample_dir), "doc_id")
    assert {doc_id: row["ids"] for doc_id, row in actual.items()} == {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in sample_documents(sample_dir)
    }
    assert all(row["round_trip"] for row in actual.values())

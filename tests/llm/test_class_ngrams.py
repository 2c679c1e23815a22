"""Tests for the class n-gram model against a Counter-based reference implementation."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from reeldex.llm import plans, word_shards
from reeldex.llm.class_ngrams import END, END_CLASS, RARE_CLASS, ClassModel
from reeldex.llm.exchange_clustering import count_class_bigrams, run_exchange_clustering
from tests.costs import measured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    corpus,
    sort_rows,
    collect_results,
    sample_documents,
    split_words,
)
from tests.support import by_id


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), END]


def sentences(seed, count=6):
    """Generate synthetic text that cycles through three word categories in a fixed order."""
    rng = random.Random(seed)
    return " ".join(
        f"{category}{int(rng.random() ** 2 * 30)}"
        for _ in range(count)
        for category in "anv"
    )


def base_score(tokens, counts):
    total = counts.total() + len(counts) + 1
    return sum(math.log10((counts[token] + 1) / total) for token in tokens)


def test_exchange_clustering_reaches_local_optimum():
    bigrams = np.random.default_rng(0).poisson(0.8, (14, 14)) ** 2

    def log_likelihood(classes):
        pairs = count_class_bigrams(bigrams, classes, 4)
        marginal_products = np.outer(pairs.sum(axis=1), pairs.sum(axis=0))
        return pairs[pairs > 0] @ np.log(
            pairs[pairs > 0] / marginal_products[pairs > 0]
        )

    initial_classes = np.array([0, *[1] * 13])
    classes = run_exchange_clustering(bigrams, initial_classes, 4, fixed=1, sweeps=50)
    neighbours = [
        np.where(np.arange(14) == word, target, classes)
        for word in range(1, 14)
        for target in (1, 2, 3)
    ]
    assert (
        log_likelihood(initial_classes)
        < log_likelihood(classes)
        >= max(map(log_likelihood, neighbours)) - 1e-6
    )


def test_clusters_words_by_category_and_penalises_reversed_or_noisy_text(spark):
    docs = corpus(spark, [(seed, sentences(seed)) for seed in range(300)])
    model = ClassModel.fit(docs, classes=3, core_words=45, head_words=60)
    assignments = {
        (row["word"][:1], row["word_class"]) for row in model.vocabulary.collect()
    }
    assert len(assignments) == len({word_class for _, word_class in assignments}) == 4

    fluent = sentences(1000)
    texts = [fluent, " ".join(reversed(fluent.split())), fluent.replace(" ", "$$ ")]
    perplexity = dict(
        collect_results(
            model.score(corpus(spark, enumerate(texts))), "doc_id", "perplexity"
        )
    )
    assert 10 * perplexity[0] < min(perplexity[1], perplexity[2])


def test_clusters_words_without_frequent_neighbours(spark):
    # Words with suffix 99 are adjacent only to words with suffix 50, and neither group is among the most frequent.
    texts = ["a0 n0 v0 a0 n0 v0"] * 200 + ["a50 n0 v0 a0 n50 v0 a0 n0 v50"] * 40
    texts += ["a0 n0 v50 a99 n50 v0 a50 n99 v50 a0 n50 v99 a50 n0 v0"] * 4
    model = ClassModel.fit(
        corpus(spark, enumerate(texts)), classes=3, core_words=3, head_words=4
    )
    assignments = {
        (row["word"][:1], row["word_class"]) for row in model.vocabulary.collect()
    }
    assert len(assignments) == len({word_class for _, word_class in assignments}) == 4


@pytest.mark.parametrize("order, head_words", [(2, 1000), (3, 20)])
def test_scores_match_reference_implementation(spark, order, head_words):
    texts = [*EDGE_CASE_TEXTS, *map(sentences, range(40)), sentences(99, 10_000)]
    train_rows = [*enumerate(texts), (12, texts[12]), (12, "a1 a1"), (None, "A1 </s>")]
    eval_rows = [*train_rows, (100, "a1 never seen"), (101, sentences(101))]
    docs = corpus(spark, train_rows)
    model = ClassModel.fit(
        docs, classes=3, order=order, core_words=15, head_words=head_words
    )

    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    word_to_class = {
        row["word"]: row["word_class"] for row in model.vocabulary.collect()
    }
    oov_count = 1 + sum(count == 1 for count in counts.values())
    class_counts = Counter(map(word_to_class.get, counts.elements())) + Counter(
        {RARE_CLASS: oov_count}
    )
    oov_count /= len(counts) + 1

    def extract_ngrams(text):
        classes = [END_CLASS] * (order - 1) + [
            word_to_class.get(token, RARE_CLASS) for token in tokenize_text(text)
        ]
        return [tuple(classes[i : i + order]) for i in range(len(classes) - order + 1)]

    ngram_counts = Counter(
        ngram[i:]
        for _, text in train_rows
        for ngram in extract_ngrams(text)
        for i in range(order)
    )

    def transition_prob(ngram):
        if not ngram:
            return 1 / 5
        next_counts = [ngram_counts[*ngram[:-1], next_class] for next_class in range(5)]
        n_distinct = max(1, sum(map(bool, next_counts)))
        return (ngram_counts[ngram] + n_distinct * transition_prob(ngram[1:])) / (
            sum(next_counts) + n_distinct
        )

    def build_expected_row(doc_id, text):
        tokens = tokenize_text(text)
        score = sum(
            math.log10(
                transition_prob(ngram)
                * (counts[token] or oov_count)
                / class_counts[ngram[-1]]
            )
            for token, ngram in zip(tokens, extract_ngrams(text))
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            pytest.approx(base_score(tokens, counts)),
            pytest.approx(score),
        )

    scored_df = model.score(corpus(spark, eval_rows, "Score"))
    assert model.n_tokens == counts.total()
    assert collect_results(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    ) == sort_rows(build_expected_row(*row) for row in eval_rows)


def test_reassignment_passes_do_not_shuffle_one_row_per_token(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"{category}{rng.randrange(500)}" for category in "anv" * 100)
        for _ in range(100)
    ]
    with measured(spark) as metrics:
        model = ClassModel.fit(
            corpus(spark, enumerate(texts)), classes=3, core_words=30, head_words=30
        )
    assert metrics["shuffled_rows"] < 2 * model.n_tokens


def test_classes_are_independent_of_shard_count(spark, monkeypatch):
    docs = corpus(spark, enumerate([*EDGE_CASE_TEXTS, *map(sentences, range(60))]))

    def fit_and_collect():
        model = ClassModel.fit(docs, classes=3, core_words=15, head_words=20)
        return sorted(model.vocabulary.collect()), model.class_ngrams.tolist()

    baseline = fit_and_collect()
    monkeypatch.setattr("reeldex.llm.class_ngrams._CELLS_PER_SHARD", 16)
    assert fit_and_collect() == baseline


def test_classes_are_fetched_once_per_reassignment_pass(spark, monkeypatch):
    original_visit_shards = word_shards.visit_shards
    schemas = []

    def spy_visit_shards(shards, messages, visitor, schema, *args):
        schemas.append(schema)
        return original_visit_shards(shards, messages, visitor, schema, *args)

    monkeypatch.setattr(word_shards, "visit_shards", spy_visit_shards)
    ClassModel.fit(
        corpus(spark, enumerate(map(sentences, range(30)))), classes=3, core_words=15
    )
    assert schemas.count(word_shards.MESSAGE) == schemas.count(word_shards.SHARD) + 1


@pytest.mark.parametrize("largest", [0, 255, 256, 2**16, 2**24, 2**32 - 1])
def test_packed_counts_round_trip_at_each_integer_width(largest):
    cells = np.unique([0, largest // 3, largest])
    packed = word_shards.pack_counts(cells, cells[::-1])
    assert np.array_equal(word_shards.unpack_counts(packed), [cells, cells[::-1]])


def test_empty_input(spark):
    model = ClassModel.fit(corpus(spark, []))
    assert collect_results(model.score(corpus(spark, [])), "doc_id") == []
    actual = collect_results(
        model.score(corpus(spark, [(1, "a b")])),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert actual == [(3, 0, 0.0, pytest.approx(3 * math.log10(1 / 66)))]


def test_plan_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    docs = sample_documents(sample_dir)
    actual = by_id(plans.text_scores(spark, sample_dir), "doc_id")
    held_out_ids = {
        doc["doc_id"] for doc in docs if crc32(str(doc["doc_id"]).encode()) % 7 == 2
    }
    train_texts = [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids]
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    assert {row["train_tokens"] for row in actual.values()} == {counts.total()}
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == held_out_ids
    for doc in docs:
        assert actual[doc["doc_id"]]["base_score"] == pytest.approx(
            base_score(tokenize_text(doc["text"]), counts)
        )
    assert (
        sum(
            actual[doc_id]["score"] - actual[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )

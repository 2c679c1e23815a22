"""Tests for the language identification GRU: gradient checks and held-out accuracy."""

import random

import numpy as np
import pytest

from reeldex.llm import plans
from reeldex.llm.gru import PADDING, Network
from reeldex.llm.language_id import LanguageModel
from tests.llm.corpora import corpus, collect_results, sample_documents
from tests.support import by_id

# Two synthetic languages with identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"up": ["abc", "bcd", "cde"], "down": ["cba", "dcb", "edc"]}


def random_utterance(language, seed, n_words=30):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_utterance(language, seed), language)
        for seed in range(40)
        for language in SYLLABLES
    ]
    rows += [(None, None, "lost"), (1, "123", "lost"), (2, "unlabelled", None)]
    return LanguageModel.fit(
        corpus(spark, rows, "label", more=", lang string"), steps=80, context=48
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(param.astype(np.float64) for param in Network.initial(3, 2, rng))
    )
    symbols = rng.integers(0, 3, (7, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[4:, 1] = PADDING

    def compute_loss():
        return -np.log(
            network.probabilities(symbols)[:, labels, range(4)][symbols != PADDING]
        ).mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        perturbation = 1e-6 * rng.standard_normal(weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_padding_does_not_affect_probabilities():
    network = Network.initial(4, 3, np.random.default_rng(0))
    symbols = np.arange(10)[:, None]
    padded_probs = network.probabilities(np.vstack((symbols, np.full((5, 1), PADDING))))
    assert (
        np.allclose(padded_probs[:10], network.probabilities(symbols), atol=1e-6)
        and not padded_probs[10:].any()
    )


def test_learns_letter_order_and_scores_full_text(spark, model):
    mostly_down = (
        f"{random_utterance('up', 1, 30_000)} {random_utterance('down', 2, 70_000)}"
    )
    rows = [(1, random_utterance("up", 99))] * 2 + [
        (2, mostly_down),
        (None, random_utterance("down", 98)),
    ]
    assert model.languages == ["down", "up"]
    assert collect_results(
        model.predict(corpus(spark, rows, "SCORE")), "doc_id", "lang_pred", "score"
    ) == [
        *[(1, "up", pytest.approx(1, abs=0.05))] * 2,
        (2, "down", pytest.approx(0.7, abs=0.05)),
        (None, "down", pytest.approx(1, abs=0.05)),
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = corpus(spark, enumerate([None, "", " \n", "12 + 3 😀", "я"]))
    actual = collect_results(model.predict(docs), "doc_id", "lang_pred", "score")
    assert (
        actual[:4] == [(i, "und", 0.0) for i in range(4)]
        and actual[4][1] in model.languages
    )


def test_empty_and_single_language_inputs(spark):
    empty_df, single_df = (
        corpus(spark, rows, more=", lang string")
        for rows in ([], [(1, "text", "only")])
    )
    untrained = LanguageModel.fit(empty_df)
    assert collect_results(untrained.predict(empty_df), "doc_id") == []
    assert collect_results(
        untrained.predict(single_df), "doc_id", "lang_pred", "score"
    ) == [(1, "und", 0.0)]
    assert collect_results(
        LanguageModel.fit(single_df).predict(single_df), "doc_id", "lang_pred", "score"
    ) == [(1, "only", 1.0)]


def test_plan_held_out_accuracy(spark, sample_dir):
    predictions = by_id(plans.languages(spark, sample_dir), "doc_id")
    held_out = [
        doc
        for doc in sample_documents(sample_dir)
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.95
    )

"""Tests for search queries and the stored index on a six-film catalog."""

import math

import pytest
from reeldex.jobs.acceptance import AcceptanceCheckError, assert_checks_pass, run_checks
from reeldex.plans import inputs
from reeldex.search import requests
from reeldex.search.matching import search

SEARCHES = {
    "everything": (requests.match_all(), {"f1", "f2", "f3", "f4", "f5"}),
    "exact keyword": (requests.term("genres", "Sci-Fi"), {"f1", "f3", "f5"}),
    "keywords keep their case": (requests.term("genres", "sci-fi"), set()),
    "person id": (requests.term("actors.id", "p5"), {"f5"}),
    "english stem": (requests.match("description", "CAMPS"), {"f1"}),
    "repeated word": (requests.match("description", "camp camp"), {"f1"}),
    "russian stem": (requests.match("title", "книга"), {"f5"}),
    "only stop words": (requests.match("description", "the"), set()),
    "a swap is one edit": (requests.fuzzy(["description"], "camp"), {"f1", "f5"}),
    "placeholder": (requests.free_text("N//A"), {"f4"}),
    "any part of a name": (
        requests.nested("actors", [("actors.name", "Dravo Camp")]),
        {"f1", "f5"},
    ),
    "one person": (
        requests.nested("actors", [("actors.name", "Dravo"), ("actors.name", "Camp")]),
        {"f1"},
    ),
    "any persons": (
        requests.must([("actors_names", "Dravo"), ("actors_names", "Camp")]),
        {"f1", "f5"},
    ),
    "unknown field": (requests.must([("title", "camp"), ("plot", "camp")]), set()),
}


@pytest.fixture(scope="module")
def index(spark, small_dir):
    return inputs.index(spark, small_dir)


@pytest.fixture(scope="module")
def scores(spark, index):
    requests_df = requests.request_table(
        spark, [request for request, _ in SEARCHES.values()]
    )
    hits = search(index, requests_df).all_hits().collect()
    return {
        name: {hit.id: hit.score for hit in hits if hit.request_id == request_id}
        for request_id, name in enumerate(SEARCHES, start=1)
    }


@pytest.mark.parametrize("name", SEARCHES)
def test_search_returns_expected_hits(scores, name):
    assert set(scores[name]) == SEARCHES[name][1]


def test_scores_follow_bm25(scores):
    def bm25_weight(doc_length: int) -> float:
        # Three descriptions contain a total of four terms, each occurring once.
        return (
            math.log(1 + 2.5 / 1.5)
            * 2.2
            / (1 + 1.2 * (0.25 + 0.75 * doc_length / (4 / 3)))
        )

    assert scores["english stem"] == pytest.approx({"f1": bm25_weight(2)})
    assert scores["repeated word"] == pytest.approx({"f1": 2 * bm25_weight(2)})
    assert scores["a swap is one edit"] == pytest.approx(
        {"f1": bm25_weight(2), "f5": 0.75 * bm25_weight(1)}
    )


def test_max_page_size_returns_all_hits(spark, index):
    requests_df = requests.request_table(
        spark, [requests.match_all(2**31 - 1), requests.match_all(2)]
    )
    pages = (
        search(index, requests_df)
        .pages()
        .select("request_id", "rank", "id", "total_hits")
        .collect()
    )
    ranked = [(rank, f"f{rank}", 5) for rank in range(1, 6)]
    assert sorted(pages) == [(1, *hit) for hit in ranked] + [
        (2, *hit) for hit in ranked[:2]
    ]


def test_acceptance_checks_compare_with_expected_values(spark, small_dir, index):
    checks = run_checks(inputs.documents(spark, small_dir), index)
    assert_checks_pass(
        checks,
        {
            "all_documents": {"observed": 5},
            "fuzzy_word": {"observed": 2, "top_id": "f1"},
        },
    )
    with pytest.raises(
        AcceptanceCheckError,
        match="placeholder_in_page.observed is 1, expected 0; typo",
    ):
        assert_checks_pass(
            checks, {"placeholder_in_page": {"observed": 0}, "typo": {"top_id": None}}
        )

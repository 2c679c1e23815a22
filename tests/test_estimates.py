"""Tests that sketches stay within their error bounds and models beat their baselines on held-out films."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit, size, when
from reeldex.learning import genres, ratings
from reeldex.learning.holdout import is_held_out
from reeldex.operators.facets import is_rated
from reeldex.plans import facets, facets_sql, inputs, text, text_sql
from reeldex.search import requests
from reeldex.search.matching import search
from reeldex.workspace import pin
from tests.small_catalog import film
from tests.support import assert_same_rows, by_id, collect_dicts, run_sql, write_tables


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return pin(inputs.documents(spark, sample_dir))


def test_approx_people_per_genre_is_within_error_bounds(spark, data_dir):
    rows = facets.approx_people_per_genre(spark, data_dir).collect()
    estimated = {(row.genre, row.role): row for row in rows}
    exact = {
        (row["genre"], row["role"]): row
        for row in run_sql(facets_sql.EXACT_PEOPLE_PER_GENRE, data_dir)
    }
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key].documents == row["documents"]
        assert estimated[key].people == pytest.approx(row["people"], rel=0.05)


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    terms = run_sql(
        f"SELECT term FROM {text_sql.PROSE_TERMS} WHERE field = 'description'", data_dir
    )
    counts = Counter(row["term"] for row in terms)
    total = len(terms)
    estimated = by_id(text.approx_frequent_terms(spark, data_dir), "term")
    assert estimated.keys() >= {
        term for term, count in counts.items() if count >= 0.001 * total
    }
    for term, row in estimated.items():
        assert row["total_terms"] == total
        assert abs(row["occurrences"] - counts[term]) <= 0.0005 * total <= counts[term]


def test_genre_model_beats_majority_baseline_without_label_leakage(documents):
    predictions_df, metrics = genres.suggest_genres(documents)
    docs_by_id = by_id(documents)
    predictions = by_id(predictions_df)
    assert predictions.keys() == {
        key for key, row in docs_by_id.items() if not row["genres"] or key[-1] in "012"
    }
    assert all(0 <= row["confidence"] <= 1 for row in predictions.values())
    is_correct = [
        row["genre"] in docs_by_id[key]["genres"]
        for key, row in predictions.items()
        if row["held_out"]
    ]
    assert metrics["accuracy"] == pytest.approx(sum(is_correct) / len(is_correct))
    assert metrics["accuracy"] > metrics["baseline"] + 0.3

    is_labeled_holdout = is_held_out() & (size("genres") > 0)
    masked_genres = when(is_labeled_holdout, array(lit("Secret"))).otherwise(
        col("genres")
    )
    masked_predictions_df, _ = genres.suggest_genres(
        documents.withColumn("genres", masked_genres)
    )
    assert_same_rows(
        collect_dicts(masked_predictions_df), collect_dicts(predictions_df)
    )


def test_rating_model_beats_mean_baseline_without_label_leakage(documents):
    predictions_df, metrics = ratings.estimate(documents)
    docs_by_id = by_id(documents)
    predictions = by_id(predictions_df)
    labels = {key: row["imdb_rating"] for key, row in docs_by_id.items()}
    assert predictions.keys() == {
        key for key in labels if not 0 < labels[key] <= 10 or key[-1] in "012"
    }
    assert all(0 <= row["estimate"] <= 10 for row in predictions.values())
    squared_errors = [
        (row["estimate"] - labels[key]) ** 2
        for key, row in predictions.items()
        if row["held_out"]
    ]
    assert metrics["error"] == pytest.approx(
        (sum(squared_errors) / len(squared_errors)) ** 0.5
    )
    assert metrics["error"] < 0.9 * metrics["baseline"]

    masked_rating = when(is_held_out() & is_rated(), 1.0).otherwise(col("imdb_rating"))
    masked_predictions_df, _ = ratings.estimate(
        documents.withColumn("imdb_rating", masked_rating)
    )
    assert_same_rows(
        collect_dicts(masked_predictions_df), collect_dicts(predictions_df)
    )


def test_rating_model_uses_all_predictive_features(spark, tmp_path):
    # Each of 1,500 terms appears in 16 films that are all rated 2 or all rated 8.
    films = [
        film(
            f"{term_id}-{suffix:x}",
            "2024-01-01",
            f"w{term_id}",
            rating=2.0 + 6 * (term_id % 2),
        )
        for term_id in range(1500)
        for suffix in range(16)
    ]
    _, metrics = ratings.estimate(
        inputs.documents(spark, write_tables(tmp_path, film_work=films))
    )
    # Shrinkage leaves 10 / 23 of the baseline RMSE. With only 1,000 of the terms, the ratio would be 0.68.
    assert metrics["error"] < 0.5 * metrics["baseline"]

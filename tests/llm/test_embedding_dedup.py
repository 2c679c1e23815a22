"""Tests for embedding deduplication against the full cosine similarity matrix."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reeldex.llm import plans
from reeldex.llm.cap_filters import ProductCode, normalize_rows
from reeldex.llm.embedding_dedup import mark_similar_vectors
from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    collect_results,
    connected_components,
)
from tests.support import make_df

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def run_embedding_dedup(spark, rows, **kwargs):
    vectors_df = make_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    extra_columns = [
        lit(name).alias(name)
        for name in [*INTERNAL_COLUMN_NAMES, "vector", "digest", "N_LINKS"]
    ]
    return collect_results(
        mark_similar_vectors(vectors_df.select("*", *extra_columns), **kwargs), *COLUMNS
    )


def test_list_decoding_finds_exactly_the_directions_above_the_threshold():
    rng = np.random.default_rng(0)
    code = ProductCode.draw(64, 2, rng)
    unit_vectors = normalize_rows(rng.standard_normal((50, 64)))
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*code.words.swapaxes(1, 2))]
    )
    expected = np.nonzero(unit_vectors @ code.rotation @ directions.T >= code.threshold)
    assert len(expected[0]) > 50
    assert np.array_equal(code.decode(unit_vectors), expected)


@pytest.mark.parametrize("dimension", [16, 64, 300])
def test_high_recall_at_threshold_with_no_false_positives(spark, dimension):
    rng = np.random.default_rng(dimension)
    base, orthogonal = normalize_rows(rng.standard_normal((1200, dimension))).reshape(
        2, 600, -1
    )
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.930001, 0.929999], [500, 100])[:, None]
    vectors = np.vstack(
        (base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal))
    )
    link_counts = [
        row[1]
        for row in run_embedding_dedup(
            spark, [(i, list(vector), i % 600) for i, vector in enumerate(vectors)]
        )
    ]
    assert sum(link_counts[:500]) >= 495
    assert max(link_counts) == 1 and not any(link_counts[500:600])


@pytest.mark.parametrize("noise", [0.17, 0.24])
def test_dense_cluster_spanning_tiles_counts_each_link_once(spark, noise):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(64) + noise * rng.standard_normal((150, 64))
    vectors = np.vstack((cluster, cluster[[0] * 30], rng.standard_normal((200, 64))))
    labels = np.arange(len(vectors)) % 7 == 0
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = [(i, list(vector), int(labels[i])) for i, vector in enumerate(vectors)]
    assert run_embedding_dedup(spark, rows, tile=32, recall=0.999999) == [
        (i, adjacency[i].sum() - 1, component_id, component_id == i)
        for i, component_id in component_ids.items()
    ]


def test_tight_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("A tile was compared")

    monkeypatch.setattr("reeldex.llm.embedding_dedup._new_links", fail_if_called)
    cluster = 1 + 0.01 * np.random.default_rng(2).standard_normal((1000, 64))
    rows = [(i, list(vector), 0) for i, vector in enumerate(cluster)]
    assert run_embedding_dedup(spark, rows) == [
        (i, 999, 0, i == 0) for i in range(1000)
    ]


def test_links_duplicates_but_not_invalid_or_mismatched_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    unmatched_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0], 2),
        (15, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e300, 2e300], 1),
        (22, [1e-300, 2e-300], 1),
    ]
    assert run_embedding_dedup(
        spark, [*unmatched_rows, *duplicate_rows, (None, [1.0, 2.0], 1)]
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(16)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _, _ in duplicate_rows),
        (None, 0, None, True),
    ]


def test_empty_input(spark):
    assert run_embedding_dedup(spark, []) == []


def test_plan_matches_brute_force(spark, sample_dir):
    table = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toArrow()
    )
    unit_vectors = normalize_rows(np.array(table["embedding"].to_pylist()))
    labels = table["label"].to_numpy()
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    actual = plans.similar_embeddings(spark, sample_dir).orderBy("vec_id").toArrow()
    assert actual["n_links"].to_pylist() == (adjacency.sum(axis=1) - 1).tolist()

"""Tests for SimHash deduplication against per-bit majority voting and all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reeldex.llm import plans
from reeldex.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    mark_near_duplicates,
)
from tests.llm import corpora
from tests.llm.corpora import corpus, random_text, collect_results, connected_components
from tests.support import make_df, collect_dicts


def fingerprint(text):
    words = corpora.split_words(corpora.ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def components(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return connected_components(
        range(len(fingerprints)), np.argwhere(adjacency).tolist()
    )


def test_edge_case_long_and_near_duplicate_texts(spark):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "a B",
        random_text(1, 50_000),
        *(f"{random_text(2, 400)} x{suffix}" for suffix in range(60)),
    ]
    fingerprints = [fingerprint(text) for text in texts]
    component_ids = components(fingerprints, 2)
    marked_df = mark_near_duplicates(corpus(spark, enumerate(texts), "Fingerprint"))
    actual = collect_results(marked_df, "doc_id", "fingerprint", "component_id", "kept")
    assert [
        (doc_id, value % 2**64, component_id, kept)
        for doc_id, value, component_id, kept in actual
    ] == [
        (i, value, component_ids[i], component_ids[i] == i)
        for i, value in enumerate(fingerprints)
    ]
    assert len(set(component_ids.values())) < len(set(fingerprints))


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_skewed_shards_preserve_connected_components(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    perturbed = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for centre in centres
        for n in range(5)
    }
    dense_cluster = {centres[0] ^ rng.getrandbits(15) << 49 for _ in range(700)}
    fingerprints = sorted(perturbed | dense_cluster)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(
        make_df(spark, zip(signed), "fingerprint long"), max_distance
    ).collect()
    index_pairs = [(signed.index(src), signed.index(dst)) for src, dst in edges]
    assert connected_components(range(len(fingerprints)), index_pairs) == components(
        fingerprints, max_distance
    )


def test_keeps_one_row_per_component_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (None, "A b c"),
        (3, "a  b c"),
        (None, "other"),
        (5, None),
        (6, ""),
    ]
    actual = collect_results(
        drop_near_duplicates(corpus(spark, rows)), "doc_id", "text"
    )
    assert actual == [(2, "a b c"), (5, None), (None, "other")]


def test_empty_input(spark):
    assert collect_results(mark_near_duplicates(corpus(spark, [])), "doc_id") == []


def test_plan_matches_brute_force(spark, sample_dir):
    docs = sorted(corpora.sample_documents(sample_dir), key=lambda doc: doc["doc_id"])
    fingerprints = [fingerprint(doc["text"]) for doc in docs]
    component_ids = components(fingerprints, 2)
    actual = sorted(
        tuple(row.values())[:3]
        for row in collect_dicts(plans.near_copies(spark, sample_dir))
    )
    assert actual == [
        (doc["doc_id"], f"{fingerprints[i]:016x}", docs[component_ids[i]]["doc_id"])
        for i, doc in enumerate(docs)
    ]

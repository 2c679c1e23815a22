"""Tests for graph jobs against brute-force reference implementations."""

import random
from itertools import combinations

import pytest
import regex

from reeldex.operators.graph import connected_components, compute_bfs_distances
from reeldex.plans import people
from reeldex.plans.inputs_sql import DOCUMENT_CREDITS, TIMESTAMPED_FILMS
from tests.brute_force import alignment_distance, build_adjacency, shortest_path_lengths
from tests.odd_catalog import NAMES, ROLES
from tests.small_catalog import film
from tests.support import make_df, run_sql, write_tables


@pytest.fixture(scope="module")
def sparse_dir(spark, tmp_path_factory):
    """Write a catalogue with many small components and one chain of films with a BFS source person at each end."""
    rng = random.Random(2)
    random_names = [
        "".join(rng.choices("abcё ", k=rng.randint(2, 7))) for _ in range(150)
    ]
    persons = [(f"p{i}", name) for i, name in enumerate(NAMES + random_names)]
    persons += [(f"c{i}", "Dravo Camp" if i in (0, 8) else "Link") for i in range(9)]
    credits = [
        (f"f{rng.randrange(120)}", f"p{rng.randrange(180)}", rng.choice(ROLES))
        for _ in range(190)
    ]
    credits += [
        (f"f{120 + i}", f"c{i + offset}", "actor")
        for i in range(8)
        for offset in (0, 1)
    ]
    films = [film(f"f{i}", None if i < 5 else "2024-01-01") for i in range(128)]
    output_dir = tmp_path_factory.mktemp("sparse")
    return write_tables(
        output_dir, film_work=films, person=persons, person_film_work=credits
    )


@pytest.fixture(params=["sparse_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def build_cast_graph(data_dir: str) -> dict:
    """Build the bipartite graph of films and persons."""
    credits = run_sql(DOCUMENT_CREDITS, data_dir)
    return build_adjacency(
        (("film", row["id"]), ("person", row["person_id"])) for row in credits
    )


def test_name_variant_groups(spark, data_dir):
    def normalize(name: str | None) -> str:
        return " ".join(
            regex.findall(r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*", name or "")
        ).lower()

    def is_variant(a: str, b: str) -> bool:
        return a == b or (min(len(a), len(b)) >= 3 and alignment_distance(a, b) == 1)

    names = {
        row["id"]: name
        for row in run_sql("FROM person", data_dir)
        if (name := normalize(row["full_name"]))
    }
    adjacency = build_adjacency(
        (a, b) for a, b in combinations(names, 2) if is_variant(names[a], names[b])
    )
    groups = {
        person_id: shortest_path_lengths(person_id, adjacency)
        for person_id in list(adjacency)
    }
    expected = [
        (person_id, min(group), len(group)) for person_id, group in groups.items()
    ]
    assert sorted(people.name_variant_groups(spark, data_dir).collect()) == sorted(
        expected
    )


def test_credit_components(spark, data_dir):
    graph, expected = build_cast_graph(data_dir), []
    for row in run_sql(TIMESTAMPED_FILMS, data_dir):
        component = shortest_path_lengths(("film", row["id"]), graph)
        film_ids = [key for node_type, key in component if node_type == "film"]
        expected.append(
            (row["id"], min(film_ids), len(film_ids), len(component) - len(film_ids))
        )
    assert sorted(people.credit_components(spark, data_dir).collect()) == sorted(
        expected
    )


def test_collaboration_distance(spark, data_dir):
    graph = build_cast_graph(data_dir)
    names = {
        row["person_id"]: row["name"] for row in run_sql(DOCUMENT_CREDITS, data_dir)
    }
    hops_by_source = {
        key: shortest_path_lengths(("person", key), graph)
        for key, name in names.items()
        if name == "Dravo Camp"
    }

    def find_nearest_source(person_id: str) -> tuple:
        node = ("person", person_id)
        candidates = [
            (hops[node] // 2, source_id)
            for source_id, hops in hops_by_source.items()
            if node in hops
        ]
        return min(candidates, default=(None, None))

    expected = [
        (person_id, *find_nearest_source(person_id)) for person_id in sorted(names)
    ]
    assert sorted(people.collaboration_distance(spark, data_dir).collect()) == expected


def test_each_long_chain_forms_one_component(spark):
    edges = [
        (f"{chain}{n:04d}", f"{chain}{n + 1:04d}")
        for chain in "xy"
        for n in range(1000)
    ]
    labels = connected_components(make_df(spark, edges, "a string, b string")).collect()
    assert len(labels) == 2002
    assert len({component for _, component in labels}) == 2
    assert all(node[0] == component[0] for node, component in labels)


def test_bfs_traverses_full_depth_of_long_chain(spark):
    edges = [(i + offset, i) for i in range(25) for offset in (0, 1)]
    memberships = make_df(spark, edges, "member int, group int")
    sources = make_df(spark, [(0,)], "member int")
    distances_df = compute_bfs_distances(memberships, sources).select(
        "member", "distance", "nearest"
    )
    assert sorted(distances_df.collect()) == [(i, i, 0) for i in range(26)]

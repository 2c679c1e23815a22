"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from collections import defaultdict
from collections.abc import Iterable


def alignment_distance(a: str, b: str) -> int:
    """Compute the optimal string alignment distance using the full dynamic programming table."""
    table = {}
    for i in range(len(a) + 1):
        for j in range(len(b) + 1):
            if not i or not j:
                table[i, j] = i + j
                continue
            costs = [
                table[i - 1, j] + 1,
                table[i, j - 1] + 1,
                table[i - 1, j - 1] + (a[i - 1] != b[j - 1]),
            ]
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                costs.append(table[i - 2, j - 2] + 1)
            table[i, j] = min(costs)
    return table[len(a), len(b)]


def build_adjacency(edges: Iterable[tuple]) -> dict:
    """Map each node to its set of neighbors, treating the edges as undirected."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_path_lengths(source, adjacency: dict) -> dict:
    """Return the hop count from ``source`` to every reachable node, using breadth-first search."""
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances

"""Connected components and shortest paths, implemented as iterative joins and aggregations.

Neighbors are only ever reduced with partial aggregation, so skew is not a problem: a node with a
third of all edges costs no more than the same number of edges spread over other nodes.
"""

from collections import deque
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from reeldex.workspace import (
    broadcast_if_small,
    new_scratch_path,
    observed,
    materialize_with_metrics,
    materialize_with_keys,
    save_table,
    size_in_bytes,
)

_HOPS_PER_STEP = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a, b`` with a representative of its ``component``.

    Uses randomized contraction: each step hashes the nodes and merges them towards their lowest-hash neighbors. See
    Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). A star contracts in
    one step and a path by a constant factor, so few steps are needed and each runs on a smaller graph.
    """
    scratch_path = new_scratch_path(edges.sparkSession, "components")
    merge_mappings = []
    for step in count():
        targets, target_lookup = materialize_with_keys(
            _find_merge_targets(edges, step), "node", "target"
        )
        merge_mappings.append(targets)
        edges, observation = observed(
            _contract_edges(edges, target_lookup), edges=F.count("*")
        )
        # Write to a table for accurate size statistics; estimation errors would compound across steps.
        edges = save_table(edges, f"{scratch_path}/{step}")
        if not observation.get["edges"]:
            return reduce(_compose_merge_targets, reversed(merge_mappings)).toDF(
                "node", "component"
            )


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Find each ``node``'s merge ``target`` by repeatedly following the neighbor with the lowest hash.

    Such a walk ends in a two-node cycle, so the smaller of its last two nodes is used as the target.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    priority = struct(xxhash64(lit(step), "neighbour"), "neighbour")
    min_neighbors = symmetric_edges.groupBy("node").agg(
        F.min(priority)["neighbour"].alias("stop")
    )
    walks, next_hops = materialize_with_keys(min_neighbors, "node", "stop")
    for _ in range(_HOPS_PER_STEP - 1):
        walks = walks.selectExpr("node", "stop AS previous").join(
            next_hops.toDF("previous", "stop"), "previous"
        )
    return walks.select("node", least("previous", "stop").alias("target"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    relabeled = edges.join(targets.toDF("a", "x"), "a").join(
        targets.toDF("b", "y"), "b"
    )
    return (
        relabeled.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def _compose_merge_targets(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two merge mappings, resolving each target in ``earlier`` through ``later``."""
    joined = earlier.join(later.toDF("target", "final"), "target", "left")
    return joined.select("node", coalesce("final", "target").alias("target"))


def compute_bfs_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search over ``member, group`` rows; members of a group are one hop apart.

    Returns each ``member`` reachable from the sources, with its ``distance`` and ``nearest`` source
    (the smallest on ties). The search traverses groups and never generates member pairs. Each level
    is written to a table, so neither lineage nor size estimates grow with depth. Visited groups
    and members are pruned whenever they make up at least a quarter of the remaining rows.
    """
    spark = memberships.sparkSession
    scratch_path = new_scratch_path(spark, "levels")
    frontier = sources.select("member", col("member").alias("nearest"))
    # An already visited neighbor of the frontier can only be in the current or the previous level.
    recent_levels: deque[DataFrame] = deque(maxlen=2)
    remaining_rows = memberships.count()
    visited_rows = 0
    visited_groups = []
    for distance in count():
        frontier, observation = observed(frontier, members=F.count("*"))
        recent_levels.append(
            save_table(frontier, f"{scratch_path}/distance={distance}")
        )
        if not observation.get["members"]:
            return spark.read.parquet(scratch_path)
        by_group = memberships.join(recent_levels[-1], "member").groupBy("group")
        frontier_groups, metrics = materialize_with_metrics(
            by_group.agg(
                F.min("nearest").alias("nearest"), F.count("*").alias("entries")
            ),
            size=size_in_bytes("group", "nearest"),
            rows=zeroifnull(F.sum("entries")),
        )
        group_members = memberships.join(
            broadcast_if_small(frontier_groups.drop("entries"), metrics["size"]),
            "group",
        )
        neighbors = group_members.groupBy("member").agg(
            F.min("nearest").alias("nearest")
        )
        frontier = neighbors.join(
            reduce(DataFrame.union, recent_levels), "member", "left_anti"
        )

        # All rows of an expanded member belong to visited groups, so pruning by group removes them too.
        visited_groups.append(frontier_groups.select("group"))
        visited_rows += metrics["rows"]
        if 4 * visited_rows >= remaining_rows:
            unvisited = memberships.join(
                reduce(DataFrame.union, visited_groups), "group", "left_anti"
            )
            memberships = save_table(unvisited, new_scratch_path(spark, "memberships"))
            remaining_rows = memberships.count()
            visited_rows = 0
            visited_groups = []

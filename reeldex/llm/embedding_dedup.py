"""Detect near-duplicate embeddings by exactly comparing vectors that share a spherical-cap filter.

Identical vectors are first deduplicated into a single node. The members of a filter are compared in
tiles of bounded size, and a pair is counted only under the first filter it shares. A tile emits one row
per linked member, with its link count and one edge, so the full pair list is never emitted or shuffled.

A ball is a set of vectors within half the threshold angle of a centroid, so all its members are linked.
A dense cluster of near-duplicates is therefore checked against its centroid, and needs tile comparisons
only with vectors outside the ball.
"""

import math
from collections.abc import Callable
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sign,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reeldex.functions.evaluation import let
from reeldex.llm import arrays
from reeldex.llm.arrays import Batches
from reeldex.llm.cap_filters import ProductCode, draw_codes, normalize_rows
from reeldex.llm.corpus import AliasedFrame
from reeldex.llm.staging import materialize, materialize_for_join
from reeldex.operators.graph import connected_components
from reeldex.workspace import repartition_across_cores

_VECTORS_PER_BATCH = 1024
_ROUNDING_TOLERANCE = 1e-9


def mark_similar_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    blocks: int = 3,
    tile: int = 128,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every row.

    Two rows are linked if they have the same label and dimension and their cosine similarity, in double
    precision, is at least ``min_cosine``. Labels are ignored if ``label_col`` is None. There are no false
    positives. A pair exactly at the threshold is found with probability ``recall``, and closer pairs with
    higher probability. ``component_id`` is the smallest id in the connected component, and rows with that
    id are marked as kept.

    Each code has ``256 ** blocks`` filters. Three blocks handle up to about a billion vectors per label;
    each additional block cuts filter occupancy by a factor of 256 but requires more codes. A task
    compares at most about ``tile`` by ``tile`` vectors at a time.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite element. Duplicate rows are linked to each other. Other columns pass through
    unless a result column has the same name. Empty input produces an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 1 <= blocks <= 6):
        raise ValueError(
            "The cosine lies in (0, 1], the recall in (0, 1), and a code has 1 to 6 blocks"
        )
    label = col(label_col) if label_col else lit(0)
    aliased = AliasedFrame(vectors, id=col(id_col), label=label, vector=col(vector_col))
    digest = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    rows = aliased.rows.withColumn("digest", when(_is_linkable(), digest))
    by_vector = rows.dropna(subset="digest").groupBy("digest", "label", "vector")
    nodes = by_vector.agg(F.min("id").alias("first"), count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    codes = partial(
        draw_codes, cosine=min_cosine, recall=recall, blocks=blocks, seed=seed
    )
    postings = _build_filter_postings(nodes, codes)
    balls = _assign_balls(nodes, postings.filter(col("size") > tile), min_cosine)
    tile_links = _assign_tiles(
        nodes, materialize(postings.join(balls.drop("copies"), "node", "left")), tile
    ).mapInArrow(
        partial(_verify_tiles, min_cosine=min_cosine),
        "node long, root long, links long",
    )
    verified_links = materialize(tile_links.union(_count_links_within_balls(balls)))
    with_components = rows.join(
        materialize_for_join(_compute_components(nodes, verified_links)),
        "digest",
        "left",
    )
    component_id = coalesce("component_id", "id")
    return aliased.restore(
        with_components,
        n_links=zeroifnull("n_links"),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("id")),
    )


def _max_abs(vector: Column) -> Column:
    return greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))


def _is_linkable() -> Column:
    # Spark orders NaN above infinity, so checking the min and max catches any non-finite element.
    max_abs = _max_abs(col("vector"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    has_id_and_label = col("id").isNotNull() & col("label").isNotNull()
    return has_id_and_label & has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def _build_filter_postings(
    nodes: DataFrame, codes: Callable[[int], list[ProductCode]]
) -> DataFrame:
    """Return a row per ``node`` and ``filter`` it shares with other nodes, with the filter's ``size``.

    Similar vectors share many filters, so filters with identical members are deduplicated.
    """
    decoded = nodes.select(
        "node", xxhash64("label", size("vector")).alias("space"), "vector"
    ).mapInArrow(
        partial(_list_decode, codes=codes),
        "node long, space long, code int, direction long",
    )
    postings = materialize(
        decoded.select("node", xxhash64("space", "code", "direction").alias("filter"))
    )
    filters = postings.groupBy("filter").agg(
        count("*").alias("size"),
        F.min("node").alias("lowest"),
        bit_xor(xxhash64("node")).alias("all"),
    )
    distinct_filters = (
        filters.filter("size > 1")
        .groupBy("size", "lowest", "all")
        .agg(F.min("filter").alias("filter"))
    )
    return materialize(
        postings.join(
            materialize_for_join(distinct_filters.select("filter", "size")), "filter"
        )
    )


def _list_decode(
    batches: Batches, codes: Callable[[int], list[ProductCode]]
) -> Batches:
    codes = cache(codes)
    for batch in batches:
        lengths = arrays.list_lengths(batch["vector"])
        for dimension in np.unique(lengths).tolist():
            for rows in pa.table(batch.filter(lengths == dimension)).to_batches(
                _VECTORS_PER_BATCH
            ):
                unit_vectors = _to_unit_matrix(rows["vector"])
                matched_rows, directions = zip(
                    *(code.decode(unit_vectors) for code in codes(dimension))
                )
                code_ids = arrays.parent_indices(
                    np.array([len(matches) for matches in matched_rows])
                ).astype(np.int32)
                postings = rows.select(["node", "space"]).take(
                    np.concatenate(matched_rows)
                )
                postings = postings.append_column("code", pa.array(code_ids))
                yield postings.append_column(
                    "direction", pa.array(np.concatenate(directions))
                )


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    return normalize_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _assign_balls(
    nodes: DataFrame, oversized_postings: DataFrame, min_cosine: float
) -> DataFrame:
    """Group nodes by their largest filter, used as the ``ball`` id, and keep those near the group's centroid."""
    largest_filters = oversized_postings.groupBy("node").agg(
        F.max(struct("size", "filter"))["filter"].alias("ball")
    )
    unit_vector = _normalize_vector(col("vector")).alias("unit")
    candidates = materialize(
        nodes.join(largest_filters, "node").select(
            "node", "copies", "ball", unit_vector
        )
    )
    coordinates = candidates.select("ball", posexplode("unit").alias("axis", "value"))
    axis_sums = coordinates.groupBy("ball", "axis").agg(F.sum("value").alias("value"))
    centroid = _normalize_vector(
        sort_array(collect_list(struct("axis", "value")))["value"]
    )
    centroids = materialize_for_join(
        axis_sums.groupBy("ball").agg(centroid.alias("centre"))
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    members = candidates.join(centroids, "ball").filter(
        _dot(col("unit"), col("centre")) >= half_angle_cosine
    )
    return materialize(members.select("node", "copies", "ball"))


def _normalize_vector(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor.cast("double"),
            lambda denominator: transform(
                values, lambda value: try_divide(value, denominator)
            ),
        )

    return let(
        divide(vector, _max_abs(vector)),
        lambda scaled: divide(scaled, sqrt(_dot(scaled, scaled))),
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _count_links_within_balls(balls: DataFrame) -> DataFrame:
    totals = balls.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    with_totals = balls.join(materialize_for_join(totals), "ball")
    return with_totals.selectExpr("node", "root", "total - copies AS links").filter(
        "links > 0"
    )


def _assign_tiles(nodes: DataFrame, postings: DataFrame, tile: int) -> DataFrame:
    """Hash each filter's members into bands and replicate them to every tile (band pair) involving their band.

    Members of a filter's largest ball (``main``) go in the last bands, which need no comparison with each other.
    """
    ball_sizes = postings.groupBy("filter", "size", "ball").agg(
        count("ball").alias("n")
    )
    filters = ball_sizes.groupBy("filter", "size").agg(
        F.max(struct("n", "ball")).alias("main")
    )
    band_counts = filters.select(
        "filter",
        col("main.ball").alias("main"),
        ceil((col("size") - col("main.n")) / tile).alias("outer"),
        ceil(col("main.n") / tile).alias("inner"),
    )
    in_main_ball = col("ball") == col("main")
    band_hash = F.hash("node", "filter")
    n_outer_bands = col("outer")
    band_assignment = struct(
        "filter",
        when(in_main_ball, n_outer_bands + pmod(band_hash, "inner"))
        .otherwise(pmod(band_hash, n_outer_bands))
        .alias("band"),
        when(in_main_ball, n_outer_bands)
        .otherwise(n_outer_bands + col("inner"))
        .alias("faced"),
    )
    by_node = postings.join(
        materialize_for_join(band_counts.filter(n_outer_bands > 0)), "filter"
    ).groupBy("node", "ball")
    members = nodes.join(
        materialize_for_join(by_node.agg(collect_list(band_assignment).alias("seats"))),
        "node",
    )
    banded = members.select("*", inline("seats"))
    tiled = banded.withColumn(
        "facing", explode(sequence(lit(0), col("faced") - 1))
    ).select(
        "filter",
        xxhash64("filter", least("band", "facing"), greatest("band", "facing")).alias(
            "tile"
        ),
        sign(col("band") - col("facing")).cast("int").alias("side"),
        F.filter("seats.filter", lambda filter_id: filter_id < col("filter")).alias(
            "earlier"
        ),
        coalesce("ball", "node").alias("ball"),
        "node",
        "copies",
        "vector",
    )
    return repartition_across_cores(tiled, "tile").sortWithinPartitions(
        "tile", "filter", "node"
    )


def _verify_tiles(batches: Batches, min_cosine: float) -> Batches:
    for rows, offsets in arrays.rebatch_by_group(batches, ["tile", "filter"]):
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for start, stop in pairwise(offsets):
            left, right = _new_links(rows[start:stop], min_cosine)
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
            roots[start:stop] = start + arrays.union_find(
                np.arange(stop - start), left, right
            )
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _new_links(tile: pa.RecordBatch, min_cosine: float) -> tuple[np.ndarray, ...]:
    """Return the row pairs in a tile that meet ``min_cosine`` and share neither a ball nor an earlier filter."""
    unit_vectors = _to_unit_matrix(tile["vector"])
    side = tile["side"].to_numpy()
    ball = tile["ball"].to_numpy()
    linked = (
        np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
        & (side[:, None] == -side)
        & (ball[:, None] != ball)
    )
    if linked.any():
        earlier_filters = tile["earlier"].flatten().dictionary_encode()
        membership = np.zeros((len(tile), len(earlier_filters.dictionary)), np.float32)
        membership[
            arrays.parent_indices(arrays.list_lengths(tile["earlier"])),
            earlier_filters.indices.to_numpy(),
        ] = 1
        linked &= membership @ membership.T == 0
    return np.nonzero(linked)


def _compute_components(nodes: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` by ``digest`` for every node with links or exact duplicates."""
    edges = materialize(
        verified_links.filter("node != root")
        .selectExpr("node AS a", "root AS b")
        .distinct()
    )
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.join(
        link_counts.join(connected_components(edges), "node"), "node", "left"
    )
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    component = coalesce("component", "node").alias("component")
    linked_nodes = materialize(
        joined.select("digest", "first", n_links, component).filter("n_links > 0")
    )
    component_ids = materialize_for_join(
        linked_nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    return linked_nodes.join(component_ids, "component").select(
        "digest", "n_links", "component_id"
    )

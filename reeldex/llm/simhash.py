"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index on positional bytes.

Fingerprints within Hamming distance ``d`` have the same byte at ``8 - d`` or more of their eight
positions. The index counts the matching bytes of each pair, keeps the pairs that reach this threshold,
and verifies their distance. Matching on a single byte would pair a fingerprint with 1/256 of the corpus,
so the index is sharded by bit masks, chosen so that every near-duplicate pair shares at least one shard.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from reeldex.llm import arrays
from reeldex.llm.arrays import Batches
from reeldex.llm.corpus import DOC_KEY, Corpus, id_from_key
from reeldex.llm.staging import (
    materialize,
    materialize_with_metrics,
    materialize_for_join,
)
from reeldex.operators.graph import connected_components

SEED = 42

_POSITIONS = 8
_MAX_SHARD_SIZE = 256
_COUNTS_PER_BATCH = 1_000_000
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


def mark_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a 64-bit ``fingerprint``, a ``component_id`` and a ``kept`` flag to every document.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, with no false
    negatives. Each connected component is identified by its smallest document id, and that document
    is kept.

    Null, empty or blank text has fingerprint 0 and is linked like any other. Null ids sort last.
    Rows with the same id and text count as one document and all receive its result. Other columns
    pass through unless they share a name with an output column. Empty input gives empty output.
    """
    corpus = Corpus(docs, id_col, text_col)
    return corpus.restore(
        corpus.rows.join(
            materialize_for_join(
                _find_component_representatives(corpus, shingle, max_distance)
            ),
            DOC_KEY,
        ),
        fingerprint=col("fingerprint"),
        component_id=id_from_key("leader"),
        kept=col("leader") == struct(*DOC_KEY),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one row per ``mark_near_duplicates`` component, with its original columns."""
    corpus = Corpus(docs, id_col, text_col)
    kept_keys = (
        _find_component_representatives(corpus, shingle, max_distance)
        .filter(col("leader") == struct(*DOC_KEY))
        .select(*DOC_KEY)
    )
    return corpus.restore(
        corpus.rows.join(materialize_for_join(kept_keys), DOC_KEY).dropDuplicates(
            DOC_KEY
        )
    )


def simhash(text: Column, shingle: int) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle`` consecutive words, ASCII-lowercased and joined by a single space.
    Repeated shingles count each time. A text with fewer words forms a single shingle.
    """
    return arrays.blockwise_udf(partial(_simhash, shingle=shingle), "long")(text)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a, b`` that connect distinct ``fingerprint`` values within ``max_distance``.

    The edges give the same connected components as the full set of near-duplicate pairs. Each task
    emits at most one edge per input fingerprint, regardless of how many pairs it finds.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(f"The distance must leave one of {_POSITIONS} bytes unchanged")
    sharded = _assign_shards(fingerprints, max_distance).repartition("mask", "shard")
    # A total order ensures that a retried task emits the same edges.
    sorted_shards = sharded.sortWithinPartitions("mask", "shard", "fingerprint")
    return sorted_shards.mapInArrow(
        partial(_link_shards, max_distance=max_distance), "a long, b long"
    ).distinct()


def _find_component_representatives(
    corpus: Corpus, shingle: int, max_distance: int
) -> DataFrame:
    """Return each document's ``fingerprint`` and the key of its component's representative (``leader``)."""
    if shingle < 1:
        raise ValueError("A shingle needs at least one word")
    docs = materialize(
        corpus.rows.select(
            *DOC_KEY, simhash(corpus.text, shingle).alias("fingerprint")
        ).distinct()
    )
    fingerprints = materialize(
        docs.groupBy("fingerprint").agg(F.min(struct(*DOC_KEY)).alias("first"))
    )
    components = connected_components(
        materialize(link_fingerprints(fingerprints, max_distance))
    )
    linked = materialize(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = materialize_for_join(
        linked.groupBy("component").agg(F.min("first").alias("leader"))
    )
    labeled = fingerprints.join(
        linked.drop("first").join(representatives, "component"), "fingerprint", "left"
    )
    representative = coalesce("leader", "first").alias("leader")
    return docs.join(
        materialize_for_join(labeled.select("fingerprint", representative)),
        "fingerprint",
    )


def _simhash(texts: pa.Array, shingle: int) -> pa.Array:
    words = arrays.split_words(pc.ascii_lower(texts))
    n_words = arrays.list_lengths(words)
    width = np.minimum(n_words, shingle)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    row_idx = arrays.parent_indices(n_shingles)
    first_word = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_words)[:-1], n_shingles
    )

    word_bytes, offsets = arrays.as_bytes(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )
    slices = map(
        slice, offsets[first_word].data, (offsets[first_word + width[row_idx]] - 1).data
    )
    shingles = map(word_bytes.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(row_idx)
    )

    bit_counts = [
        np.bincount(row_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, _POSITIONS).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _assign_shards(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``mask, shard, fingerprint`` rows, in shards of 2 to 256 fingerprints with equal masked bits.

    Oversized shards are split repeatedly using finer masks. This terminates, at the latest, when
    only eight bits remain unmasked.
    """
    pending = fingerprints.select(lit(0).cast("long").alias("mask"), "fingerprint")
    masks = [0]
    is_oversized = col("count") > _MAX_SHARD_SIZE
    levels = []
    while masks:
        sharded = pending.withColumn(
            "mask", explode(_refine_masks(masks, max_distance)[col("mask")])
        )
        sharded = sharded.withColumn(
            "shard", col("fingerprint").bitwiseAND(col("mask"))
        )
        # Deduplicate, since two oversized shards can send a fingerprint to the same finer shard.
        sharded = sharded.distinct() if levels else sharded
        shard_sizes = materialize_for_join(
            sharded.groupBy("mask", "shard").count().filter("count > 1")
        )
        members, metrics = materialize_with_metrics(
            sharded.join(shard_sizes, ["mask", "shard"]),
            masks=collect_set(when(is_oversized, col("mask"))),
        )
        levels.append(members.filter(~is_oversized).drop("count"))
        pending = members.filter(is_oversized).select("mask", "fingerprint")
        masks = metrics["masks"]
    return reduce(DataFrame.union, levels)


def _refine_masks(masks: Iterable[int], max_distance: int) -> Column:
    """Map each mask to finer masks, such that a near-duplicate pair still matches under at least one.

    The unmasked bits are split into ``max_distance + 2`` groups. By the pigeonhole principle, at
    least two groups contain no differing bit.
    """
    entries = []
    for mask in masks:
        free_bits = np.array(
            [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
        ).view(np.int64)
        group_masks = [
            int(group.sum()) for group in np.array_split(free_bits, max_distance + 2)
        ]
        refined_masks = [
            lit(mask | a | b).cast("long") for a, b in combinations(group_masks, 2)
        ]
        entries += [lit(mask).cast("long"), array(*refined_masks)]
    return create_map(*entries)


def _link_shards(batches: Batches, max_distance: int) -> Batches:
    for batch, offsets in arrays.rebatch_by_group(batches, ["mask", "shard"]):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in _count_filter(
            fingerprints,
            arrays.parent_indices(np.diff(offsets)),
            _POSITIONS - max_distance,
        ):
            is_near = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = arrays.union_find(roots, left[is_near], right[is_near])
        is_non_root = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )


def _count_filter(
    fingerprints: np.ndarray, shard_ids: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate row pairs that share a shard and match in at least ``min_matches`` byte positions."""
    terms = (
        (shard_ids[:, None] * _POSITIONS + np.arange(_POSITIONS)) * 256
    ).ravel() + fingerprints.view(np.uint8)
    postings = np.argsort(terms, kind="stable")
    next_posting = np.argsort(postings) + 1
    n_candidates = (
        np.searchsorted(terms[postings], terms, "right") - next_posting
    ).reshape(-1, _POSITIONS)
    next_posting = next_posting.reshape(-1, _POSITIONS)
    for rows in arrays.slice_by_size(n_candidates.sum(axis=1), _COUNTS_PER_BATCH):
        left = rows.start + arrays.parent_indices(n_candidates[rows].sum(axis=1))
        right = (
            postings[
                arrays.concat_ranges(
                    next_posting[rows].ravel(), n_candidates[rows].ravel()
                )
            ]
            // _POSITIONS
        )
        pairs, match_counts = np.unique(
            left * len(fingerprints) + right, return_counts=True
        )
        yield np.divmod(pairs[match_counts >= min_matches], len(fingerprints))

"""Substring deduplication: remove passages seen earlier in the corpus, using one FM-index per shard.

Sharding is content-based, so no text has to be sent to every shard. The anchor (minimizer) of a window
of words is the smallest hash among its shorter n-grams (Schleimer, Wilkerson and Aiken, 2003).
Identical windows have the same anchor, and adjacent windows usually share one. This splits a document
into overlapping passages, each of which is streamed to its anchor's shard and searched there.
A passage with a unique anchor cannot have a match, so its text is never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from reeldex.llm import arrays
from reeldex.llm.arrays import Batches
from reeldex.llm.corpus import DOC_KEY, Corpus
from reeldex.llm.fm_index import FMIndex
from reeldex.llm.staging import materialize, materialize_for_join

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_PASSAGE = 64
# Passages overlap, so they are extracted in smaller blocks than the default.
_CUT_BLOCK_BYTES = 1024 * 1024
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def drop_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    shard_bytes: int = 3 * 1024 * 1024,
    hot_anchor: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate passages from every text, and add ``n_words``, ``n_removed`` and ``removed``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of ``window`` consecutive words that also start earlier in the input: in a document with
    a smaller id, or earlier in the same text. ``removed`` lists the removed spans as zero-based,
    end-exclusive word offsets. The remaining text keeps its formatting.

    Each index holds about ``shard_bytes`` of passages. To limit skew, passages whose anchor occurs
    more than ``hot_anchor`` times are partitioned by individual window. Neither setting affects the
    result.

    Null text becomes an empty string, and null ids sort last. Rows with the same id and text count
    as one document and all receive its result. Other columns pass through unless they share a name
    with an output column. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    corpus = Corpus(docs, id_col, text_col)
    candidates = corpus.texts.join(
        _find_candidate_passages(corpus.texts, window, hot_anchor), DOC_KEY
    )
    passages = _sort_deterministically(candidates).mapInArrow(
        partial(_extract_passages, window=window),
        "doc long, variant long, start int, end int, anchor long, passage string",
    )
    content_key = when(
        col("passage").isNotNull(), coalesce("anchor", xxhash64("passage"))
    )
    keyed_passages = passages.withColumn(
        "anchor", content_key.otherwise(xxhash64(*DOC_KEY, "start"))
    )
    duplicates = (
        keyed_passages.repartition("anchor")
        .sortWithinPartitions("anchor", *DOC_KEY, "start")
        .mapInArrow(
            partial(_search_shards, window=window, shard_bytes=shard_bytes),
            "doc long, variant long, start int, end int",
        )
    )
    spans = duplicates.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    remove_spans_udf = arrays.blockwise_udf(
        _remove_spans,
        f"text string, n_words long, n_removed long, removed {_SPANS_TYPE}",
    )
    docs_with_spans = corpus.rows.join(materialize_for_join(spans), DOC_KEY, "left")
    return corpus.restore(
        docs_with_spans.withColumn("result", remove_spans_udf(corpus.text, "spans")),
        **{text_col: col("result.text")},
        n_words=col("result.n_words"),
        n_removed=col("result.n_removed"),
        removed=col("result.removed"),
    )


def _sort_deterministically(docs: DataFrame) -> DataFrame:
    """Sort partitions so a retried task forms the same blocks, since a row's routing depends on its block."""
    return docs.sortWithinPartitions(*DOC_KEY)


def _find_candidate_passages(
    texts: DataFrame, window: int, hot_anchor: int
) -> DataFrame:
    """Return each document's ``runs`` of windows with a repeated anchor. Hot anchors are set to null."""
    runs = _sort_deterministically(texts).mapInArrow(
        partial(_anchor_runs, window=window),
        "doc long, variant long, start int, windows int, anchor long, weight int",
    )
    # One run per block carries its anchor's count. The others are known repeats, so they can be salted.
    is_known_repeat = col("weight") == 0
    salt = when(is_known_repeat, F.hash(*DOC_KEY, "start"))
    runs_with_totals = runs.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("anchor", salt))
    )
    repeated_runs = materialize(
        runs_with_totals.filter(is_known_repeat | (col("total") > 1))
    )
    hot_anchors = (
        repeated_runs.filter(col("total") > hot_anchor)
        .select("anchor", lit(True).alias("hot"))
        .distinct()
    )
    run_struct = struct(
        "start", "windows", when(col("hot").isNull(), col("anchor")).alias("anchor")
    )
    flagged_runs = repeated_runs.join(
        materialize_for_join(hot_anchors), "anchor", "left"
    )
    return materialize_for_join(
        flagged_runs.groupBy(*DOC_KEY).agg(collect_set(run_struct).alias("runs"))
    )


def _anchor_runs(batches: Batches, window: int) -> Batches:
    """Yield runs of windows that share an anchor. Each anchor's first run in a block carries its count."""
    for block in arrays.blocks(batches, "text"):
        words = arrays.split_words(block["text"])
        n_words = arrays.list_lengths(words)
        n_windows = np.maximum(n_words - window + 1, 0)
        if not n_windows.any():
            continue
        row_idx, start = arrays.parent_indices(n_windows), arrays.concat_ranges(
            0, n_windows
        )
        first_word = arrays.lengths_to_offsets(n_words)[row_idx] + start
        # N-grams of 2/5 of a window rarely repeat by chance, but are still shared by several windows.
        ngram_size = max(1, 2 * window // 5)
        ngram_hashes = _sequence_hashes(words.flatten(), ngram_size)
        anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[first_word]
        run_starts = arrays.run_starts(row_idx, anchors)
        # Cap the run length, since periodic text keeps the same anchor indefinitely.
        n_splits = -(-np.diff(run_starts, append=len(row_idx)) // _WINDOWS_PER_PASSAGE)
        run_starts = np.repeat(
            run_starts, n_splits
        ) + _WINDOWS_PER_PASSAGE * arrays.concat_ranges(0, n_splits)
        anchors = anchors[run_starts]
        run_lengths = np.diff(run_starts, append=len(row_idx))

        # A run can contain its own duplicates, so count every occurrence of its anchor within it.
        run_idx = arrays.parent_indices(n_ngrams := run_lengths + window - ngram_size)
        occurrences = run_idx[
            ngram_hashes[arrays.concat_ranges(first_word[run_starts], n_ngrams)]
            == anchors[run_idx]
        ]
        _, first_runs, anchor_ids = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        yield pa.record_batch(
            {name: block[name].take(row_idx[run_starts]) for name in DOC_KEY}
            | {
                "start": start[run_starts].astype(np.int32),
                "windows": run_lengths.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "weight": np.bincount(
                    first_runs[anchor_ids[occurrences]], minlength=len(run_starts)
                ).astype(np.int32),
            }
        )


def _sequence_hashes(words: pa.Array, ngram_size: int) -> np.ndarray:
    """Hash every sequence of ``ngram_size`` consecutive words."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]
    ngram_hashes = np.zeros(len(words) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    return ngram_hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    minima = values[: len(values) - width + 1].copy()
    for offset in range(1, width):
        np.minimum(minima, values[offset : offset + len(minima)], out=minima)
    return minima


def _extract_passages(batches: Batches, window: int) -> Batches:
    """Yield the text of each run. A run with a null (hot) anchor yields one passage per window.

    Among identical passages in a block, only the earliest keeps its text, which reduces the shuffle
    size for hot passages. The later ones are known duplicates and need no search.
    """
    for block in arrays.blocks(batches, "text", _CUT_BLOCK_BYTES):
        start, n_windows, anchors = block["runs"].flatten().flatten()
        is_hot = anchors.is_null().to_numpy(zero_copy_only=False)
        n_passages = np.where(is_hot, n_windows, 1)
        run_idx = arrays.parent_indices(n_passages)
        row_idx = arrays.parent_indices(arrays.list_lengths(block["runs"]))[run_idx]
        start = arrays.concat_ranges(start.to_numpy(), n_passages)
        lengths = np.where(is_hot, 1, n_windows)[run_idx] + window - 1

        words = arrays.split_words(block["text"])
        first_word = (
            arrays.lengths_to_offsets(arrays.list_lengths(words))[row_idx] + start
        )
        passage_words = words.flatten().take(arrays.concat_ranges(first_word, lengths))
        passages = pc.binary_join(
            arrays.as_lists(passage_words, arrays.lengths_to_offsets(lengths)), " "
        )

        passage_ids = passages.dictionary_encode().indices.to_numpy()
        positions = _document_base_positions(block)[row_idx] + start
        first_positions = np.full(len(passage_ids), positions.max())
        np.minimum.at(first_positions, passage_ids, positions)
        yield pa.record_batch(
            {name: block[name].take(row_idx) for name in DOC_KEY}
            | {
                "start": start.astype(np.int32),
                "end": (start + lengths).astype(np.int32),
                "anchor": anchors.take(run_idx),
                "passage": pc.if_else(
                    positions == first_positions[passage_ids], passages, None
                ),
            }
        )


def _document_base_positions(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's dense document rank, shifted to leave the low 32 bits for a word offset."""
    doc, variant = (batch[name].to_numpy() for name in DOC_KEY)
    order = np.lexsort((variant, doc))
    doc_starts = arrays.run_starts(doc[order], variant[order])
    positions = np.empty(len(batch), np.int64)
    positions[order] = (
        arrays.parent_indices(np.diff(doc_starts, append=len(batch))) << 32
    )
    return positions


def _search_shards(batches: Batches, window: int, shard_bytes: int) -> Batches:
    """Yield the duplicate spans in passages, which must be sorted by anchor and then by position."""
    carryover: list[pa.RecordBatch] = []
    for shard in _rebatch_into_shards(batches, shard_bytes):
        yield shard.filter(shard["passage"].is_null()).select(
            [*DOC_KEY, "start", "end"]
        )
        batch = pa.concat_batches(
            [*carryover, shard.filter(shard["passage"].is_valid())]
        )
        if len(batch):
            duplicates, indexed = _search_shard(batch, window)
            yield duplicates
            # The last anchor may continue in the next shard, so carry its passages over.
            carryover = [
                indexed.filter(pc.equal(indexed["anchor"], batch["anchor"][-1]))
            ]


def _rebatch_into_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for block in arrays.blocks(batches, "passage", shard_bytes):
        buffer.append(block)
        buffered_bytes += block.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shard(
    batch: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Index each passage's first occurrence, search all passages, and return duplicate spans and indexed rows."""
    encoded = batch["passage"].dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    first_rows = np.unique(passage_ids, return_index=True)[1]
    words = pc.split_pattern(encoded.dictionary, " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    lengths = arrays.list_lengths(words)
    base_positions = _document_base_positions(batch)
    positions = base_positions + batch["start"].to_numpy()
    word_positions = arrays.concat_ranges(positions[first_rows], lengths)
    index = FMIndex(symbols, word_positions, lengths)

    # Identical passages share one search. Any copy after the first indexed occurrence is a full match.
    is_full_match = index.first_places(symbols, lengths)[passage_ids] < positions
    match_lengths = index.matching_statistics(symbols, word_positions, lengths, window)
    ends = np.concatenate(
        (
            (positions + lengths[passage_ids])[is_full_match],
            word_positions[match_lengths > 0] + 1,
        )
    )
    starts, ends = _merge_intervals(
        ends
        - np.concatenate(
            (lengths[passage_ids][is_full_match], match_lengths[match_lengths > 0])
        ),
        ends,
    )

    row_idx = np.unique(base_positions, return_index=True)[1][starts >> 32]
    duplicates = {name: batch[name].take(row_idx) for name in DOC_KEY} | {
        "start": (starts - base_positions[row_idx]).astype(np.int32),
        "end": (ends - base_positions[row_idx]).astype(np.int32),
    }
    return pa.record_batch(duplicates), batch.take(first_rows)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate((starts[:1], starts[gaps + 1])), np.concatenate(
        (ends[gaps], ends[-1:])
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove the words in ``spans`` from the texts, along with each word's trailing whitespace."""
    data, offsets = arrays.as_bytes(texts)
    in_word = np.append((data != 0x20) & ((data < 0x09) | (data > 0x0D)), False)
    is_segment_start = in_word & ~np.roll(in_word, 1)
    is_segment_start[offsets] = True
    # A segment is a word with its trailing whitespace, or the leading whitespace of a text.
    segment_starts = np.flatnonzero(is_segment_start)
    word_segments = np.flatnonzero(in_word[segment_starts])
    first_word = np.searchsorted(segment_starts[word_segments], offsets)

    base_positions = arrays.parent_indices(arrays.list_lengths(spans)) << 32
    starts, ends = _merge_intervals(
        *(base_positions + bound.to_numpy() for bound in spans.flatten().flatten())
    )
    row_idx, lengths = starts >> 32, ends - starts
    starts -= row_idx << 32
    keep_mask = np.ones(len(segment_starts) - 1, bool)
    keep_mask[
        word_segments[arrays.concat_ranges(first_word[row_idx] + starts, lengths)]
    ] = False
    output_offsets = arrays.lengths_to_offsets(np.diff(segment_starts) * keep_mask)[
        np.searchsorted(segment_starts, offsets)
    ]

    removed_spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), (starts + lengths).astype(np.int32)], ["start", "end"]
    )
    result = {
        "text": arrays.from_bytes(
            data[np.repeat(keep_mask, np.diff(segment_starts))],
            output_offsets,
            pa.string(),
        ),
        "n_words": np.diff(first_word),
        "n_removed": np.bincount(row_idx, lengths, len(texts)).astype(np.int64),
        "removed": arrays.as_lists(
            removed_spans, np.searchsorted(row_idx, np.arange(len(texts) + 1))
        ),
    }
    return pa.record_batch(result).to_struct_array()

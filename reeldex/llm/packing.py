"""Pack documents into training sequences that each contain the same mixture of sources.

The documents of a source form a token queue. A deficit round-robin schedule assigns a range of each
queue to each sequence, so a single shuffle can route every token to the task that packs it.
A source that makes up a third of the corpus supplies a third of every task's input, so it causes no skew.

The schedule is sent to every task, so it lists only the largest sources. The others share queue 0, where
each still has its own quantum and deficit. Their totals stay in a DataFrame, so their number is unbounded.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    asc,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from tokenizers import Tokenizer

from reeldex.llm import arrays
from reeldex.llm.arrays import Batches
from reeldex.llm.corpus import text_or_empty
from reeldex.llm.mixture import MixtureSchedule, own_part, allocate_to_windows
from reeldex.llm.staging import (
    materialize,
    materialize_with_metrics,
    materialize_for_join,
)
from reeldex.llm.token_ids import CachingTokenizer
from reeldex.operators.ranking import with_row_number

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " source string, ids binary"
)
_ID_DTYPE = np.dtype("<u4")
_ID_BYTES_PER_BATCH = 1024 * 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
    windows_per_task: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of ``window`` tokens.

    Returns one row per document piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, the ``source``,
    and the ``ids`` as unsigned little-endian 32-bit integers. Every token belongs to exactly one piece,
    and only the last sequence can be short. Documents are queued in read order.

    Without ``weights``, every sequence matches the source distribution of the corpus; a source whose
    share is less than one token per sequence gets a token periodically. Token counts for the
    ``max_queues`` largest sources are collected to the driver; this limit affects only rounding.
    With ``weights``, the named sources are mixed in those proportions until they are exhausted. The key
    ``None`` sets the combined weight of all other sources and defaults to the smallest weight. Those
    sources split it in proportion to their token counts.

    Null text is treated as empty and still gets ``end_id``. A null source counts as one of the other
    sources, and a null document id stays null. Duplicate rows are packed once per occurrence. Other
    columns are ignored. Empty input produces an empty result.
    """
    if min(window, windows_per_task, *(weights or {}).values()) <= 0:
        raise ValueError(
            "The window, the windows per task and all weights must be positive"
        )
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    input_df = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        col(source_col).cast("string").alias("source"),
        text_or_empty(col(text_col)).alias("text"),
    )
    storage_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    tokenize = partial(
        _tokenize, definition=spark.sparkContext.broadcast(definition), end_id=end_id
    )
    # Wrap the source in an array to make the join key null-safe.
    tokenized = materialize(
        input_df.mapInArrow(
            partial(tokenize, stored=storage_dtype),
            "doc_id long, source string, run long, position long, doc_tokens long, ids binary",
        )
    ).withColumn("key", array("source"))
    run_totals = materialize(
        tokenized.groupBy("key", "run").agg(F.sum("doc_tokens").alias("tokens"))
    )
    source_totals = run_totals.groupBy("key").agg(F.sum("tokens").alias("tokens"))

    sources = (
        sorted(set(weights) - {None})
        if weights
        else _largest_sources(source_totals, max_queues)
    )
    queue = zeroifnull(
        array_position(lit(sources).cast("array<string>"), col("key")[0])
    )
    queue_totals = dict(run_totals.groupBy(queue).agg(F.sum("tokens")).collect())
    queue_lengths = [
        queue_totals.get(queue_id, 0) for queue_id in range(len(sources) + 1)
    ]
    queue_weights = (
        [weights.get(name, min(weights.values())) for name in [None, *sources]]
        if weights
        else queue_lengths
    )
    schedule_kwargs = {
        "mixture": MixtureSchedule(queue_lengths, queue_weights),
        "span": window * windows_per_task,
        "stored": storage_dtype,
    }

    run_offset = F.sum("tokens").over(Window.partitionBy("key").orderBy("run")) - col(
        "tokens"
    )
    run_starts = run_totals.select(
        "key", "run", queue.alias("queue"), run_offset.alias("before")
    )
    if queue_lengths[0]:
        run_starts = run_starts.join(
            _compute_source_splits(source_totals.filter(queue == 0)), "key", "left"
        )
    else:
        run_starts = run_starts.withColumn(
            "splits", lit(None).cast("array<array<long>>")
        )
    queued = tokenized.join(materialize_for_join(run_starts), ["key", "run"]).select(
        "doc_id",
        "source",
        "queue",
        "splits",
        "doc_tokens",
        expr("before + position AS position"),
        "ids",
    )
    chunks = queued.mapInArrow(
        partial(_split_into_segments, **schedule_kwargs),
        "doc_id long, source string, queue long, doc_tokens long,"
        " stretch long, position long, start long, ids binary",
    )
    return chunks.groupBy("stretch").applyInArrow(
        lambda group: _fill_windows(group, window, **schedule_kwargs), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``window`` unless the token count is already a power of two.
    """
    piece = struct("offset", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
        * _ID_DTYPE.itemsize
    )
    padded = rpad(ids, n_bytes.cast("int"), lit(np.array(pad_id, _ID_DTYPE).tobytes()))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))


def _largest_sources(source_totals: DataFrame, limit: int) -> list[str]:
    non_null_sources = source_totals.withColumn("source", col("key")[0]).dropna(
        subset="source"
    )
    return sorted(
        row["source"]
        for row in non_null_sources.orderBy(desc("tokens"), "source").take(limit)
    )


def _compute_source_splits(source_totals: DataFrame) -> DataFrame:
    """Compute the ``splits`` argument of ``own_part`` for each source ``key`` in the shared queue."""
    source_totals, metrics = materialize_with_metrics(source_totals, sources=count("*"))
    depth = max(1, (metrics["sources"] - 1).bit_length())
    source_levels = (
        with_row_number(source_totals, [desc("tokens"), asc("key")])
        .withColumn("level", explode(sequence(lit(0), lit(depth - 1))))
        .withColumn("pair", expr("shiftright(position - 1, level + 1)"))
        .withColumn("side", expr("shiftright(position - 1, level) % 2"))
    )
    pair_totals = source_levels.groupBy("level", "pair").agg(
        F.sum("tokens").alias("whole"),
        F.sum(col("tokens") * col("side")).alias("second"),
    )
    side_tokens = when(col("side") == 1, col("second")).otherwise(
        col("whole") - col("second")
    )
    level_splits = collect_list(
        struct("level", array(side_tokens, "whole", "side").alias("split"))
    )
    by_source = source_levels.join(
        materialize_for_join(pair_totals), ["level", "pair"]
    ).groupBy("key")
    return by_source.agg(sort_array(level_splits, asc=False)["split"].alias("splits"))


def _tokenize(
    batches: Batches, definition: Broadcast, end_id: int, stored: np.dtype
) -> Batches:
    """Tokenize each document and record its ``position`` among its source's tokens in this partition (``run``)."""
    get_tokenizer = cache(lambda: CachingTokenizer(definition.value))
    tokens_by_source = Counter()
    for block in arrays.blocks(batches, "text"):
        ids, offsets = get_tokenizer().encode(block["text"])
        ids = np.insert(ids.astype(stored), offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        positions = []
        for source, length in zip(
            block["source"].cast(pa.binary()).tolist(), lengths.tolist()
        ):
            positions.append(tokens_by_source[source])
            tokens_by_source[source] += length
        yield pa.record_batch(
            {name: block[name] for name in ("doc_id", "source")}
            | {
                "run": np.full(len(block), TaskContext.get().partitionId()),
                "position": positions,
                "doc_tokens": lengths,
                "ids": _ids_to_binary(ids, arrays.lengths_to_offsets(lengths)),
            }
        )


def _split_into_segments(
    batches: Batches, mixture: MixtureSchedule, span: int, stored: np.dtype
) -> Batches:
    """Split documents into chunks at the boundaries between output segments (``stretch``) of ``span`` tokens."""
    segment_ids = range(-(-mixture.total // span))
    for batch in arrays.blocks(batches, "ids", _ID_BYTES_PER_BATCH):
        queue_offsets_at = cache(lambda segment: mixture.served(segment * span))
        chunks = []
        doc_metadata = zip(
            *(
                batch[name].tolist()
                for name in ("queue", "splits", "position", "doc_tokens")
            )
        )
        for row, (queue, splits, doc_start, length) in enumerate(doc_metadata):
            position, to_source_offset = doc_start, partial(
                own_part, splits=splits or []
            )
            while position < doc_start + length:
                next_segment = bisect_right(
                    segment_ids,
                    position,
                    key=lambda segment: to_source_offset(
                        queue_offsets_at(segment)[queue]
                    ),
                )
                chunks.append((row, next_segment - 1, position, position - doc_start))
                position = to_source_offset(queue_offsets_at(next_segment)[queue])
        row, segment, position, start = np.array(chunks, np.int64).reshape(-1, 4).T
        ids, offsets = _binary_to_ids(batch["ids"], stored)
        yield pa.record_batch(
            {
                name: batch[name].take(row)
                for name in ("doc_id", "source", "queue", "doc_tokens")
            }
            | {"stretch": segment, "position": position, "start": start}
            | {"ids": _ids_to_binary(ids, np.append(offsets[row] + start, len(ids)))}
        )


def _fill_windows(
    chunks: pa.Table, window: int, mixture: MixtureSchedule, span: int, stored: np.dtype
) -> pa.Table:
    """Pack one segment's chunks into sequences, ending a piece at every allocation or document boundary."""
    chunks = chunks.sort_by(
        [("queue", "ascending"), ("source", "ascending"), ("position", "ascending")]
    )
    segment_start = chunks["stretch"][0].as_py() * span
    allocations = mixture.grants(segment_start, segment_start + span, window)
    ids, chunk_offsets = _binary_to_ids(chunks["ids"].combine_chunks(), stored)
    window_indices, sizes = _allocations_by_source(chunks, chunk_offsets, allocations)
    allocation_offsets = arrays.lengths_to_offsets(sizes)
    output_order = np.argsort(window_indices, kind="stable")
    output_offsets = np.empty_like(sizes)
    output_offsets[output_order] = (
        segment_start + arrays.lengths_to_offsets(sizes[output_order])[:-1]
    )

    piece_offsets = np.union1d(chunk_offsets, allocation_offsets)
    chunk_idx, allocation_idx = (
        np.searchsorted(bounds, piece_offsets[:-1], "right") - 1
        for bounds in (chunk_offsets, allocation_offsets)
    )
    sequence_id, offset = np.divmod(
        output_offsets[allocation_idx]
        + piece_offsets[:-1]
        - allocation_offsets[allocation_idx],
        window,
    )
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk_idx),
            "start": chunks["start"].to_numpy()[chunk_idx]
            + piece_offsets[:-1]
            - chunk_offsets[chunk_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": chunks["doc_tokens"].take(chunk_idx),
            "sequence_id": sequence_id,
            "offset": offset,
            "source": chunks["source"].take(chunk_idx),
            "ids": _ids_to_binary(ids.astype(_ID_DTYPE), piece_offsets),
        }
    )


def _allocations_by_source(
    chunks: pa.Table, offsets: np.ndarray, allocations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and size of each per-source allocation, in the order of the sorted chunks."""
    n_shared = np.searchsorted(chunks["queue"].to_numpy(), 1)
    sources = (
        chunks["source"]
        .combine_chunks()[:n_shared]
        .dictionary_encode(null_encoding="encode")
    )
    bounds = np.append(arrays.run_starts(sources.indices.to_numpy()), n_shared)
    _, shared_windows, shared_sizes = allocate_to_windows(
        np.diff(offsets[bounds]), allocations[:, 0]
    ).T
    queues, windows = np.nonzero(allocations.T[1:])
    return np.append(shared_windows, windows), np.append(
        shared_sizes, allocations[windows, queues + 1]
    )


def _ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.from_bytes(ids, offsets * ids.itemsize, pa.binary())


def _binary_to_ids(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.as_bytes(values)
    return data.view(dtype), offsets // dtype.itemsize

"""A sharded vocabulary for iterating over a corpus while its word classes change between passes.

Each word is assigned an id once, made up of a vocabulary shard and a slot within it. Texts are stored in
chunks of bounded size, and each chunk records the slots it needs from every shard. A pass then shuffles one
packed row per chunk and shard instead of one row per word, and no task holds more than a few chunks or one shard.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reeldex.llm import arrays
from reeldex.llm.arrays import Batches
from reeldex.llm.corpus import DOC_KEY
from reeldex.llm.lexicon import look_up_rare, unpack_ranks
from reeldex.llm.staging import materialize, materialize_with_metrics

NO_NUMBER = -1
SHARD = pa.schema({"shard": pa.int64(), "classes": pa.list_(pa.int32())})
MESSAGE = pa.schema({"shard": pa.int64(), "chunk": pa.int64(), "data": pa.binary()})

# Takes a shard id, its classes indexed by slot, and its (chunk, data) messages; returns output rows.
ShardVisitor = Callable[[int, np.ndarray, Iterable[tuple[int, bytes]]], Iterable[tuple]]

_SLOTS = 2**32
_VALUE = np.dtype("<u4")
_CHUNK_RANK_BYTES = 1024 * 1024
_CHUNKS_PER_TASK = 32
_ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class Chunks:
    """The chunks of a corpus and the number of tasks to use for each pass over them.

    Packed rows are fast to process, so tasks sized by bytes would be dominated by startup and teardown.
    """

    rows: DataFrame
    tasks: int


def assign_word_ids(words: DataFrame, shards: int) -> DataFrame:
    """Assign each distinct ``word`` a ``shard``, a zero-based ``slot``, and an id (``number``) combining both."""
    slot = row_number().over(Window.partitionBy("shard").orderBy("word")) - 1
    sharded = words.withColumn("shard", pmod(xxhash64("word"), shards)).withColumn(
        "slot", slot
    )
    return materialize(
        sharded.withColumn("number", col("shard") * _SLOTS + col("slot"))
    )


def build_shards(vocab: DataFrame) -> DataFrame:
    """Collect the vocabulary's ``word_class`` values, ordered by slot, into rows with the ``SHARD`` schema."""
    classes_by_slot = sort_array(collect_list(struct("slot", "word_class")))[
        "word_class"
    ]
    return vocab.groupBy("shard").agg(classes_by_slot.alias("classes"))


def decode_shards(shards: DataFrame, vocab: DataFrame) -> DataFrame:
    """Return each vocabulary ``word`` with the ``word_class`` stored in its shard."""
    classes = shards.select("shard", posexplode("classes").alias("slot", "word_class"))
    return (
        vocab.drop("word_class")
        .join(classes, ["shard", "slot"])
        .select("word", "word_class")
    )


def build_chunks(
    ranked_texts: DataFrame, vocab: DataFrame, head_numbers: Broadcast
) -> Chunks:
    """Group whole rank-encoded texts into chunks. ``head_numbers`` maps each rank to a word id or ``NO_NUMBER``."""
    word_id = coalesce("number", lit(NO_NUMBER))
    rare_word_ids = look_up_rare(
        ranked_texts, vocab.select("word", "number"), word_id, combine=False
    )
    texts = ranked_texts.join(rare_word_ids, DOC_KEY, "left").select(
        "ranks", "rare_values"
    )
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, head_numbers=head_numbers),
        "words binary, lengths binary, shard array<long>, data array<binary>",
    )
    chunks = chunks.withColumn("chunk", monotonically_increasing_id())
    chunks, metrics = materialize_with_metrics(chunks, rows=count("*"))
    cores = ranked_texts.sparkSession.sparkContext.defaultParallelism
    return Chunks(
        chunks, cores * max(1, ceil(metrics["rows"] / (cores * _CHUNKS_PER_TASK)))
    )


def lookup_word_classes(chunks: Chunks, shards: DataFrame) -> DataFrame:
    """Look up the word ``classes`` of each ``chunk``. The result is materialized for reuse across passes."""
    requests = chunks.rows.select("chunk", inline(arrays_zip("shard", "data")))
    data_by_shard = sort_array(collect_list(struct("shard", "data")))["data"]
    responses = visit_shards(shards, requests, _answer, MESSAGE, chunks.tasks)
    return materialize(responses.groupBy("chunk").agg(data_by_shard.alias("classes")))


def join_word_classes(chunks: Chunks, classes: DataFrame) -> DataFrame:
    """Join the chunks with the result of ``lookup_word_classes``, producing the input for ``read_chunks``."""
    chunk_rows, classes = (
        df.repartition(chunks.tasks, "chunk") for df in (chunks.rows, classes)
    )
    return chunk_rows.join(classes.hint("shuffle_hash"), "chunk")


def read_chunks(batches: Batches) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each chunk, its tokens as indices into its distinct words, and the classes of those words.

    The distinct words are ordered by shard and slot. The index just past the last word represents
    all words without an id.
    """
    for chunk in _rows(batches, at_once=1):
        yield chunk, unpack(chunk["words"]), np.concatenate(
            [*map(unpack, chunk["classes"])]
        )


def visit_shards(
    shards: DataFrame,
    messages: DataFrame,
    visit: ShardVisitor,
    schema: pa.Schema,
    tasks: int,
) -> DataFrame:
    """Call ``visit`` with each shard's classes and ``MESSAGE`` rows. A join would copy the classes into every row."""

    def visit_partition(batches: Batches) -> Iterator[tuple]:
        for shard, rows in groupby(_rows(batches), itemgetter("shard")):
            classes = np.array(next(rows)["classes"], np.int32)
            yield from visit(
                shard, classes, ((row["chunk"], row["data"]) for row in rows)
            )

    combined = shards.unionByName(messages, allowMissingColumns=True)
    combined = combined.repartitionById(tasks, col("shard").cast("int"))
    return map_to_rows(
        combined.sortWithinPartitions("shard", asc_nulls_first("chunk")),
        visit_partition,
        schema,
    )


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable], schema: pa.Schema
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields a small number of large rows as tuples."""

    def map_partition(batches: Batches) -> Batches:
        for rows in batched(func(batches), _ROWS_AT_ONCE):
            yield pa.record_batch([*map(list, zip(*rows))], schema=schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def pack_uint32(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers as byte planes, using only as many as the largest value needs."""
    width = max(1, ceil(int(values.max(initial=0)).bit_length() / 8))
    planes = b"".join(
        (values >> 8 * byte_idx).astype(np.uint8) for byte_idx in range(width)
    )
    return bytes([width]) + zstandard.compress(planes, 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers packed by ``pack_uint32``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = planes[-1].astype(_VALUE)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def pack_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress ascending cell indices and their counts."""
    packed_cells = _pack_deltas(cells)
    return (
        len(packed_cells).to_bytes(_VALUE.itemsize) + packed_cells + pack_uint32(counts)
    )


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the cell indices and counts packed by ``pack_counts``."""
    counts_offset = _VALUE.itemsize + int.from_bytes(packed[: _VALUE.itemsize])
    return unpack_ascending(packed[_VALUE.itemsize : counts_offset]), unpack(
        packed[counts_offset:]
    ).astype(np.int64)


def unpack_ascending(packed: bytes) -> np.ndarray:
    """Decompress delta-encoded integers, such as the slots in a chunk's ``data``."""
    return np.cumsum(unpack(packed).astype(np.int64))


def _pack_deltas(values: np.ndarray) -> bytes:
    deltas = values.astype(_VALUE)
    deltas[1:] -= deltas[:-1]
    return pack_uint32(deltas)


def _rows(batches: Batches, at_once: int = _ROWS_AT_ONCE) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch.slice(start, at_once).to_pylist()


def _split_into_chunks(batches: Batches, head_numbers: Broadcast) -> Batches:
    for block in arrays.blocks(batches, "ranks", _CHUNK_RANK_BYTES):
        words, lengths = unpack_ranks(block["ranks"], len(head_numbers.value))
        word_ids = np.append(
            head_numbers.value, block["rare_values"].flatten().to_numpy()
        )
        is_used = (np.bincount(words, minlength=len(word_ids)) > 0) & (
            word_ids != NO_NUMBER
        )
        distinct_ids, inverse = np.unique(word_ids[is_used], return_inverse=True)
        local_indices = np.full(len(word_ids), len(distinct_ids), _VALUE)
        local_indices[is_used] = inverse
        shards, slots = np.divmod(distinct_ids, _SLOTS)
        starts = arrays.run_starts(shards)
        bounds = pairwise([*starts, len(slots)])
        yield pa.record_batch(
            {
                "words": [pack_uint32(local_indices[words])],
                "lengths": [pack_uint32(lengths)],
                "shard": [shards[starts]],
                "data": [[_pack_deltas(slots[start:stop]) for start, stop in bounds]],
            }
        )


def _answer(
    shard: int, classes: np.ndarray, asked: Iterable[tuple[int, bytes]]
) -> Iterator[tuple]:
    return (
        (shard, chunk, pack_uint32(classes[unpack_ascending(slots)]))
        for chunk, slots in asked
    )

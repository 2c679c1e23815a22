"""Looking up every word of a corpus in a vocabulary that is too large to broadcast.

A fixed number of the commonest words, the head, is broadcast and resolved in place. That covers most
occurrences and every hot word. Only the remaining words are joined to the vocabulary, while their
documents wait as compressed ranks. The size of the head changes the cost, never a result.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from reeldex.llm import arrays
from reeldex.llm.arrays import Batches
from reeldex.llm.corpus import DOC_KEY
from reeldex.llm.staging import materialize
from reeldex.llm.word_table import WordTable

Splitter = Callable[[pa.Array], pa.ListArray]

MAX_HEAD_WORDS = 400_000

_MAX_HEAD_WORD_LENGTH = 64
_BLOCK_BYTES = 2 * arrays.BLOCK_BYTES
_RANK_DTYPE = np.dtype("<u4")


def count_words(texts: DataFrame, split: Splitter) -> DataFrame:
    """Every distinct ``word`` of the column ``text``, with its number ``n`` of occurrences."""

    def count_blocks(batches: Batches) -> Batches:
        for block in arrays.blocks(batches, "text", _BLOCK_BYTES):
            counts = _split_in_batches(block["text"], split).flatten().value_counts()
            arrays.release_memory()
            yield pa.record_batch(counts.flatten(), ["word", "n"])

    counted = texts.select("text").mapInArrow(count_blocks, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def collect_head(
    vocabulary: DataFrame, limit: int, always: str | None = None
) -> pa.RecordBatch:
    """The rows of at most ``limit`` short words and of the word ``always``, commonest first.

    Words that tie go in or out together.
    """
    short = vocabulary.filter(octet_length("word") <= _MAX_HEAD_WORD_LENGTH)
    levels = short.groupBy("n").count().orderBy(desc("n")).limit(limit).toArrow()
    fitting = levels["n"].to_numpy()[np.cumsum(levels["count"].to_numpy()) <= limit]
    is_common = col("n") >= int(fitting[-1]) if len(fitting) else lit(False)
    head = short.filter(is_common | (col("word") == always)).toArrow()
    ordered = head.sort_by([("n", "descending"), ("word", "ascending")])
    return pa.record_batch(
        [column.combine_chunks() for column in ordered.columns], ordered.column_names
    )


def broadcast_head(beside: DataFrame, words: pa.Array) -> Broadcast:
    """Send the words of the head to all tasks, ready to be looked up."""
    return beside.sparkSession.sparkContext.broadcast(WordTable(words))


def rank_words(text: Column, split: Splitter, head_words: Broadcast) -> Column:
    """A text as its compressed ``ranks`` in the head, and the ``rare`` words that have none, in order.

    ``head_words`` comes from ``share_head``.
    """
    rank = partial(_rank_words, split=split, head_words=head_words)
    return arrays.blockwise_udf(rank, "ranks binary, rare array<string>", _BLOCK_BYTES)(
        text
    )


def rare_words(text: Column, split: Splitter, head_words: Broadcast) -> Column:
    """Only the ``rare`` words of ``rank_words``."""
    find = partial(_look_up_head, split=split, head_words=head_words)
    return arrays.blockwise_udf(
        lambda texts: find(texts)[-1], "array<string>", _BLOCK_BYTES
    )(text)


def look_up_rare(
    ranked: DataFrame, vocabulary: DataFrame, value: Column, combine: bool = True
) -> DataFrame:
    """Per keyed document, a vocabulary ``value`` for each of its ``rare`` words, as ``rare_values``.

    With ``combine``, every task gathers its values of a document before they are shuffled.
    """
    asked = ranked.select(*DOC_KEY, posexplode("rare").alias("slot", "word"))
    answers = collect_set(struct("slot", value.alias("value")))
    found = asked.join(vocabulary, "word", "left")
    gathered = (found if combine else found.repartition(*DOC_KEY)).groupBy(*DOC_KEY)
    return materialize(gathered.agg(sort_array(answers)["value"].alias("rare_values")))


def unpack_ranks(ranks: pa.Array, head_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of some documents, and how many each has.

    A word is an index into the head followed by the rare words of these documents, in order.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(one), np.uint8).reshape(_RANK_DTYPE.itemsize, -1)
        for one in ranks.tolist()
    ]
    words = np.hstack(planes).T.ravel().view(_RANK_DTYPE).astype(np.int64) - 1
    rare = np.flatnonzero(words < 0)
    words[rare] = head_size + np.arange(len(rare))
    return words, np.array([own.shape[1] for own in planes])


def _split_in_batches(texts: pa.Array, split: Splitter) -> pa.ListArray:
    """The words of every text. Splitting takes many times the size of its input, so it gets little."""
    parts = arrays.slice_by_size(arrays.byte_lengths(texts), arrays.BLOCK_BYTES // 3)
    return pa.concat_arrays([split(texts[rows]) for rows in parts])


def _look_up_head(
    texts: pa.Array, split: Splitter, head_words: Broadcast
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Every word's rank from 1, or else 0; the offsets of the texts; and their words without a rank."""
    lists = _split_in_batches(texts, split)
    arrays.release_memory()
    words = lists.flatten()
    offsets = arrays.lengths_to_offsets(arrays.list_lengths(lists))
    ranks = head_words.value.ranks(words).astype(_RANK_DTYPE, copy=False)
    rare = np.flatnonzero(ranks == 0)
    return (
        ranks,
        offsets,
        arrays.as_lists(words.take(rare), np.searchsorted(rare, offsets)),
    )


def _rank_words(
    texts: pa.Array, split: Splitter, head_words: Broadcast
) -> pa.StructArray:
    ranks, offsets, rare = _look_up_head(texts, split, head_words)
    # The high bytes of ranks are mostly zero, and compress far better when they lie together.
    planes = ranks.view(np.uint8).reshape(-1, _RANK_DTYPE.itemsize).T
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = pa.array(
        [compress(own.tobytes()) for own in np.split(planes, offsets[1:-1], axis=1)]
    )
    return pa.StructArray.from_arrays([packed, rare], ["ranks", "rare"])

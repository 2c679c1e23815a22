"""Score texts with a class-based n-gram model (Brown et al., 1992).

``P(word | history) = P(class of word | classes of history) * P(word | class of word)``. Texts are
tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
)

from reeldex.llm import arrays, word_shards
from reeldex.llm.arrays import Batches
from reeldex.llm.corpus import DOC_KEY, Corpus
from reeldex.llm.exchange_clustering import (
    count_class_bigrams,
    context_gains,
    run_exchange_clustering,
    log_likelihood,
)
from reeldex.llm.lexicon import (
    MAX_HEAD_WORDS,
    collect_head,
    count_words,
    look_up_rare,
    rank_words,
    broadcast_head,
    unpack_ranks,
)
from reeldex.llm.staging import materialize, materialize_with_metrics
from reeldex.llm.word_shards import Chunks, read_chunks, unpack, join_word_classes

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""
END_CLASS, RARE_CLASS = 0, 1

_FIXED_CLASSES = 2
_MAX_CELLS = 2**23
_MAX_CLASSES = 2**12
_RANK_BYTES_PER_BATCH = 2 * 1024 * 1024
_CELLS_PER_SHARD = 2**22


@dataclass(frozen=True)
class _ClassAssignment:
    """The class of every word with an id, by shard and by chunk, and the resulting class n-gram counts."""

    shards: DataFrame
    by_chunk: DataFrame
    ngrams: np.ndarray

    def counts(self, order: int) -> np.ndarray:
        return self.ngrams.sum(axis=tuple(range(self.ngrams.ndim - order)))


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the vocabulary (``word``, count ``n``, ``word_class``) and the class n-gram counts."""

    vocabulary: DataFrame
    head: pa.RecordBatch
    class_ngrams: np.ndarray
    n_words: int
    n_singletons: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        classes: int = 64,
        order: int = 2,
        core_words: int = 2000,
        min_count: int = 4,
        sweeps: int = 8,
        head_words: int = MAX_HEAD_WORDS,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ClassModel":
        """Fit the model on all tokens. Null text is treated as empty, and rows are not deduplicated.

        The ``core_words`` most frequent words are clustered with the exchange algorithm on their full
        bigram counts. All other words are then assigned, in parallel, to the class that best fits their
        contexts. After that, class bigrams are recounted and all words reassigned until the likelihood
        stops improving. Words seen fewer than ``min_count`` times share an extra class with unknown
        words, and the end token has its own class. ``head_words`` limits the broadcast size.
        """
        n_classes = classes + _FIXED_CLASSES
        if (
            min(classes, order) < 1
            or max(n_classes ** max(order, 2), core_words**2) > _MAX_CELLS
        ):
            raise ValueError(
                f"Class n-grams and core bigrams each take 1 to {_MAX_CELLS} cells"
            )
        texts = Corpus(docs, id_col, text_col).texts
        word_counts, metrics = materialize_with_metrics(
            count_words(texts, tokens),
            words=count("*"),
            singletons=count_if(col("n") == 1),
            frequent=count_if(col("n") >= min_count),
        )
        head_size = max(head_words, core_words)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            parallelism, 1 + metrics["frequent"] * 2 * n_classes // _CELLS_PER_SHARD
        )
        shape = (n_classes,) * max(order, 2)

        def encode_texts() -> tuple[DataFrame, DataFrame]:
            top_words = collect_head(word_counts, head_size, always=END)["word"]
            ranked = materialize(_with_word_ranks(texts, top_words))
            core_classes = broadcast(
                _cluster_core_words(ranked, top_words, n_classes, core_words, sweeps)
            )
            is_assignable = isnotnull("word_class") | (col("n") >= min_count)
            words = (
                word_counts.join(core_classes, "word", "left")
                .filter(is_assignable)
                .fillna(RARE_CLASS, "word_class")
            )
            words = word_shards.assign_word_ids(words, n_shards)
            return words, word_shards.build_chunks(
                ranked, words, _broadcast_head_numbers(words, top_words, head_size)
            )

        def reassign(
            assignment: _ClassAssignment, stays: np.ndarray
        ) -> _ClassAssignment:
            return build_assignment(
                _reassign_classes(chunks, assignment, stays, min_count)
            )

        def build_assignment(shards: DataFrame) -> _ClassAssignment:
            shards = materialize(shards)
            cell_fn = partial(_class_ngram_cells, n_classes=n_classes, order=len(shape))
            by_chunk = word_shards.lookup_word_classes(chunks, shards)
            ngrams = _count_cells(
                join_word_classes(chunks, by_chunk).drop("data"), cell_fn, shape
            )
            return _ClassAssignment(shards, by_chunk, ngrams)

        indexed_words, chunks = encode_texts()
        best = reassign(
            build_assignment(word_shards.build_shards(indexed_words)),
            np.arange(n_classes) != RARE_CLASS,
        )
        while True:
            candidate = reassign(best, np.arange(n_classes) == END_CLASS)
            if log_likelihood(candidate.counts(2)) <= log_likelihood(best.counts(2)):
                break
            best = candidate
        word_classes = word_shards.decode_shards(best.shards, indexed_words)
        vocabulary = materialize(
            word_counts.join(word_classes, "word", "left").fillna(
                RARE_CLASS, "word_class"
            )
        )
        head = collect_head(vocabulary, head_size, always=END)
        return cls(
            vocabulary,
            head,
            best.counts(order),
            metrics["words"],
            metrics["singletons"],
        )

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.class_ngrams.sum())

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` to every document.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a
        unigram model with add-one smoothing. Both are finite, even with out-of-vocabulary words.

        Null text is scored as a single end token, and a null id is treated like any other id. Every
        row is scored, including duplicates. Other columns pass through unless a result column has the
        same name. Empty input produces an empty result.
        """
        corpus = Corpus(docs, id_col, text_col)
        ranked = materialize(_with_word_ranks(corpus.texts, self.head["word"]))
        class_sizes = self.class_ngrams.reshape(-1, len(self.class_ngrams)).sum(axis=0)
        # Assume unseen words have the same total frequency as singletons (Good, 1953) and are as numerous
        # as known words. Each is then less likely than any known word, so junk text scores poorly.
        class_sizes[RARE_CLASS] += self.n_singletons + 1
        score_fn = partial(
            _score_documents,
            head=_broadcast_head_entries(docs, self.head),
            transitions=docs.sparkSession.sparkContext.broadcast(
                np.log10(_witten_bell_smooth(self.class_ngrams))
            ),
            class_sizes=class_sizes,
            unknown=(self.n_singletons + 1) / (self.n_words + 1),
            base_total=self.n_tokens + self.n_words + 1,
        )
        entries = _join_rare_entries(ranked, self.vocabulary).drop("rare")
        scores = entries.mapInArrow(
            score_fn,
            "doc long, variant long, n_tokens long, n_known long, base_score double, score double",
        )
        return corpus.restore(
            corpus.rows.join(scores.dropDuplicates(DOC_KEY), DOC_KEY),
            **{
                name: col(name)
                for name in ("n_tokens", "n_known", "base_score", "score")
            },
            perplexity=F.pow(10, -col("score") / col("n_tokens")),
        )


def tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text and append the end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), END, pc.binary_join_element_wise(trimmed, END, " ")
    )
    return pc.ascii_split_whitespace(terminated)


def _with_word_ranks(texts: DataFrame, head_words: pa.Array) -> DataFrame:
    words = rank_words(col("text"), tokens, broadcast_head(texts, head_words))
    return texts.select(*DOC_KEY, words.alias("words")).select(*DOC_KEY, "words.*")


def _join_rare_entries(ranked: DataFrame, vocabulary: DataFrame) -> DataFrame:
    packed_entry = coalesce(
        col("n") * _MAX_CLASSES + col("word_class"), lit(RARE_CLASS)
    )
    entries = look_up_rare(ranked, vocabulary, packed_entry, combine=False)
    return ranked.join(entries, DOC_KEY, "left")


def _broadcast_head_entries(df: DataFrame, head: pa.RecordBatch) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        (head["n"].to_numpy(), head["word_class"].to_numpy())
    )


def _count_cells(
    df: DataFrame, cell_fn: Callable[[Batches], Iterable], shape: tuple[int, ...]
) -> np.ndarray:
    """Count the flat indices from ``cell_fn`` into an array of ``shape``, pre-aggregating per partition."""
    size = int(np.prod(shape))

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(size, np.int64)
        for cells in cell_fn(batches):
            np.add.at(counts, cells, 1)
        yield pa.record_batch(
            {"cell": (cells := np.flatnonzero(counts)), "n": counts[cells]}
        )

    cell_counts = (
        df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    totals = materialize(cell_counts).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(shape)


def _cluster_core_words(
    ranked: DataFrame, top_words: pa.Array, n_classes: int, core_words: int, sweeps: int
) -> DataFrame:
    """Compute an initial ``word_class`` for every core ``word`` and for the end token."""
    spark = ranked.sparkSession
    # Slots index the bigram matrix: the two fixed classes, then the core words. All other words count as rare.
    slots = np.where(pc.equal(top_words, END), END_CLASS, RARE_CLASS)
    core_ranks = np.flatnonzero(slots == RARE_CLASS)[:core_words]
    slots[core_ranks] = _FIXED_CLASSES + np.arange(len(core_ranks))
    n_slots = _FIXED_CLASSES + len(core_ranks)
    cell_fn = partial(
        _core_bigram_cells, slots=spark.sparkContext.broadcast(slots), n_slots=n_slots
    )
    bigrams = _count_cells(ranked.select("ranks"), cell_fn, (n_slots, n_slots))

    initial_classes = _FIXED_CLASSES + np.arange(len(core_ranks)) % (
        n_classes - _FIXED_CLASSES
    )
    classes = run_exchange_clustering(
        bigrams,
        np.append([END_CLASS, RARE_CLASS], initial_classes),
        n_classes,
        _FIXED_CLASSES,
        sweeps,
    )
    head = pa.record_batch(
        {"word": top_words, "word_class": classes[slots].astype(np.int32)}
    )
    return spark.createDataFrame(pa.table(head.filter(slots != RARE_CLASS)))


def _broadcast_head_numbers(
    indexed_words: DataFrame, top_words: pa.Array, head_size: int
) -> Broadcast:
    head = collect_head(
        indexed_words.select("word", "n", "number"), head_size, always=END
    )
    word_ids = (
        head["number"]
        .take(pc.index_in(top_words, head["word"]))
        .fill_null(word_shards.NO_NUMBER)
    )
    return indexed_words.sparkSession.sparkContext.broadcast(word_ids.to_numpy())


def _reassign_classes(
    chunks: Chunks, assignment: _ClassAssignment, stays: np.ndarray, min_count: int
) -> DataFrame:
    """Reassign each frequent word to the class that best fits its contexts, unless ``stays`` freezes its class."""
    bigrams = assignment.counts(2)
    count_fn = partial(_count_contexts, n_classes=len(bigrams))
    contexts = word_shards.map_to_rows(
        join_word_classes(chunks, assignment.by_chunk), count_fn, word_shards.MESSAGE
    )
    reassign_fn = partial(
        _reassign_shard_words,
        gains=context_gains(bigrams),
        stays=stays,
        min_count=min_count,
    )
    return word_shards.visit_shards(
        assignment.shards, contexts, reassign_fn, word_shards.SHARD, chunks.tasks
    )


def _ngram_cells(
    symbols: np.ndarray, lengths: np.ndarray, radix: int, order: int
) -> np.ndarray:
    """Return the flat index of the n-gram ending at each symbol. Texts are left-padded with end tokens (0)."""
    lagged = symbols.astype(np.int32)
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    cells = lagged.astype(np.int64)
    for lag in range(1, order):
        lagged = np.roll(lagged, 1)
        lagged[starts] = 0
        cells += lagged * radix**lag
    return cells


def _core_bigram_cells(
    batches: Batches, slots: Broadcast, n_slots: int
) -> Iterator[np.ndarray]:
    for block in arrays.blocks(batches, "ranks", _RANK_BYTES_PER_BATCH):
        words, lengths = unpack_ranks(block["ranks"], len(slots.value))
        yield _ngram_cells(
            np.append(slots.value, RARE_CLASS).take(words, mode="clip"),
            lengths,
            n_slots,
            2,
        )


def _count_contexts(batches: Batches, n_classes: int) -> Iterator[tuple]:
    """Count how often each class precedes and follows each word, per chunk and shard.

    Each message holds the non-zero (slot, context) cells and their counts.
    """
    width = 2 * n_classes
    for chunk, words, classes in read_chunks(batches):
        slots = [*map(word_shards.unpack_ascending, chunk["data"])]
        # The shards' cells are laid out contiguously, followed by the cells of words without an id.
        shard_offsets = (
            arrays.lengths_to_offsets([shard_slots[-1] + 1 for shard_slots in slots])
            * width
        )
        cell_dtype = np.promote_types(
            np.min_scalar_type(shard_offsets[-1] + width), np.uint32
        )
        row_offsets = np.concatenate(
            [
                *(
                    offset + shard_slots * width
                    for offset, shard_slots in zip(shard_offsets, slots)
                ),
                shard_offsets[-1:],
            ]
        )
        words = words.astype(np.int64)
        row_offsets, classes = (
            lookup.astype(cell_dtype).take(words)
            for lookup in (row_offsets, np.append(classes, RARE_CLASS))
        )
        # Every text ends with the end token, so rolling also makes it the left context of each first word.
        cells = np.append(
            row_offsets + np.roll(classes, 1),
            row_offsets + n_classes + np.roll(classes, -1),
        )
        cells.sort()
        cells_by_shard = np.split(
            cells, np.searchsorted(cells, shard_offsets[1:].astype(cell_dtype))
        )
        for shard, offset, shard_cells in zip(
            chunk["shard"], shard_offsets.tolist(), cells_by_shard
        ):
            starts = arrays.run_starts(shard_cells)
            counts = np.diff(starts, append=len(shard_cells)).astype(np.uint32)
            yield shard, chunk["chunk"], word_shards.pack_counts(
                shard_cells.take(starts) - offset, counts
            )


def _reassign_shard_words(
    shard: int,
    classes: np.ndarray,
    contexts: Iterable[tuple[int, bytes]],
    gains: np.ndarray,
    stays: np.ndarray,
    min_count: int,
) -> Iterator[tuple]:
    """Sum the context counts from all chunks and select the best class for each word in a shard."""
    counts = np.zeros(len(classes) * len(gains), np.int64)
    for _, message in contexts:
        np.add.at(counts, *word_shards.unpack_counts(message))
    counts = counts.reshape(len(classes), -1)
    best_classes = _FIXED_CLASSES + (counts @ gains[:, _FIXED_CLASSES:]).argmax(axis=1)
    new_classes = np.where(
        counts.sum(axis=1) >= 2 * min_count, best_classes, RARE_CLASS
    )
    yield shard, np.where(stays[classes], classes, new_classes).astype(np.int32)


def _look_up_token_entries(
    block: pa.RecordBatch, head: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the training count and class of every token in a block, and the document lengths."""
    words, lengths = unpack_ranks(block["ranks"], len(head.value[0]))
    rare_entries = np.divmod(block["rare_values"].flatten().to_numpy(), _MAX_CLASSES)
    counts, classes = (
        np.append(head_values, rare_values)[words]
        for head_values, rare_values in zip(head.value, rare_entries)
    )
    return counts, classes, lengths


def _class_ngram_cells(
    batches: Batches, n_classes: int, order: int
) -> Iterator[np.ndarray]:
    for chunk, words, classes in read_chunks(batches):
        symbols = np.append(classes, RARE_CLASS).astype(np.int32).take(words)
        yield _ngram_cells(symbols, unpack(chunk["lengths"]), n_classes, order)


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis, interpolated with lower orders (Witten and Bell, 1991)."""
    lower_order_probs = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


def _score_documents(
    batches: Batches,
    head: Broadcast,
    transitions: Broadcast,
    class_sizes: np.ndarray,
    unknown: float,
    base_total: int,
) -> Batches:
    for block in arrays.blocks(batches, "ranks", _RANK_BYTES_PER_BATCH):
        counts, classes, lengths = _look_up_token_entries(block, head)
        cells = _ngram_cells(classes, lengths, len(class_sizes), transitions.value.ndim)
        emissions = np.log10(
            np.where(counts > 0, counts, unknown) / class_sizes[classes]
        )
        token_metrics = {
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10((counts + 1) / base_total),
            "score": transitions.value.ravel()[cells] + emissions,
        }
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        doc_metrics = {
            name: np.add.reduceat(values, starts)
            for name, values in token_metrics.items()
        }
        yield pa.record_batch(
            {name: block[name] for name in DOC_KEY}
            | {"n_tokens": lengths}
            | doc_metrics
        )

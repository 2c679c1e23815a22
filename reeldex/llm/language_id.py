"""Language identification using a byte-level recurrent network over the full text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from reeldex.llm import arrays
from reeldex.llm.corpus import AliasedFrame
from reeldex.llm.gru import PADDING, Adam, Network

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 1024
_SEQUENCES_PER_STEP = 32
_SEQUENCES_PER_BATCH = 768
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: its language labels, trained network and context length in bytes."""

    languages: list[str]
    network: Network
    context: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_examples: int = 4000,
        hidden: int = 16,
        context: int = 96,
        steps: int = 200,
        seed: int = 0,
        text_col: str = "text",
        label_col: str = "lang",
    ) -> "LanguageModel":
        """Train by backpropagation through time on a bounded sample of the labelled documents.

        The sample has at most ``max_examples`` excerpts of 1,024 characters, is roughly balanced across
        languages, and depends only on the texts. Rows with a null label or no letters are ignored, and
        duplicate texts count once. If no rows remain, the model has no languages.
        """
        sample = _sample_excerpts(
            docs.select(text_col, label_col).toDF("text", "label"), max_examples
        )
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(seed)
        model = cls(
            languages.tolist(), Network.initial(hidden, len(languages), rng), context
        )
        if len(languages) > 1:
            model._train(sample["text"].combine_chunks(), labels, steps, rng)
        return model

    def predict(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its probability as ``score``.

        Each text is processed in full, in chunks of ``context`` bytes, and probabilities are averaged
        over all positions. Predictions depend only on the text and require no shuffle.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the first entry in ``languages``. Every row gets a prediction, and other
        columns are preserved unless an output column has the same name. Empty input returns an empty
        result.
        """
        classify_udf = arrays.blockwise_udf(
            self._classify, "language string, score double"
        )
        text = when(_has_letter(col(text_col)), col(text_col)).otherwise("")
        aliased = AliasedFrame(docs, best=classify_udf(text))
        return aliased.restore(
            aliased.rows, lang_pred=col("best.language"), score=col("best.score")
        )

    def _train(
        self, texts: pa.Array, labels: np.ndarray, steps: int, rng: np.random.Generator
    ) -> None:
        data, offsets = arrays.as_bytes(texts)
        lengths = np.diff(offsets)
        sampling_probs = (
            lengths / np.bincount(labels, lengths)[labels] / len(self.languages)
        )
        optimiser = Adam(self.network)
        for step in range(steps):
            batch_indices = rng.choice(
                len(labels), _SEQUENCES_PER_STEP, p=sampling_probs
            )
            starts = offsets[batch_indices] + rng.integers(
                np.maximum(lengths[batch_indices] - self.context // 2, 1)
            )
            gradients = self.network.gradients(
                self._columns(data, starts, offsets[batch_indices + 1]),
                labels[batch_indices],
            )
            optimiser.step(gradients, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = arrays.as_bytes(texts)
        lengths = np.diff(offsets)
        chunk_counts = -(-lengths // self.context) * bool(self.languages)
        row_indices = arrays.parent_indices(chunk_counts)
        starts = offsets[row_indices] + self.context * arrays.concat_ranges(
            0, chunk_counts
        )
        # Column 0 represents UNDETERMINED. It stays 0, so argmax picks it only for texts with no chunks.
        prob_sums = np.zeros((len(texts), 1 + len(self.languages)))
        for batch in arrays.slice_by_size(
            np.ones_like(row_indices), _SEQUENCES_PER_BATCH
        ):
            symbols = self._columns(
                data, starts[batch], offsets[row_indices[batch] + 1]
            )
            np.add.at(
                prob_sums[:, 1:],
                row_indices[batch],
                self.network.probabilities(symbols).sum(axis=0).T,
            )
        languages = pa.array([UNDETERMINED, *self.languages]).take(
            prob_sums.argmax(axis=1)
        )
        scores = np.minimum(prob_sums.max(axis=1) / np.maximum(lengths, 1), 1)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])

    def _columns(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Build a batch with one column of ``context`` symbols per start offset, padded from its end offset."""
        positions = starts + np.arange(self.context)[:, None]
        return np.where(
            positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, limit: int) -> pa.Table:
    """Sample at most ``limit`` excerpts by text hash, stratified by label."""
    labelled = docs.withColumn("label", col("label").cast("string")).dropna(
        subset="label"
    )
    labelled = labelled.filter(_has_letter(col("text"))).withColumn(
        "hash", xxhash64("text")
    )
    label_counts = labelled.groupBy("label").agg(
        approx_count_distinct("hash").alias("texts")
    )
    # The sample cannot contain more languages than examples, so the limit also bounds the broadcast size.
    languages = label_counts.orderBy(desc("texts"), "label").limit(limit).toArrow()
    with_counts = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(languages)), "label"
    )
    approx_rank = pmod("hash", lit(2**52)) / 2**52 * col("texts")
    start = (
        pmod(F.hash("hash"), greatest(length("text") - _EXCERPT_CHARACTERS + 1, lit(1)))
        + 1
    )
    sampled = with_counts.filter(approx_rank * len(languages) < limit).select(
        approx_rank.alias("place"),
        "label",
        substring("text", start, _EXCERPT_CHARACTERS).alias("text"),
    )
    return sampled.distinct().orderBy(*sampled.columns).limit(limit).toArrow()

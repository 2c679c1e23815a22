"""Functions of ``(spark, data_dir)`` that run the operators with production settings on a directory's tables.

Text and token ids are reported as digests, which are small enough to audit and to compare between runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
)

from reeldex.llm import chat, piece_lattice
from reeldex.llm.class_ngrams import ClassModel
from reeldex.llm.corpus import text_or_empty
from reeldex.llm.embedding_dedup import mark_similar_vectors
from reeldex.llm.exact_dedup import WHITESPACE_PATTERN, mark_exact_duplicates
from reeldex.llm.language_id import LanguageModel
from reeldex.llm.line_dedup import drop_common_lines
from reeldex.llm.packing import pack_documents
from reeldex.llm.piece_model import PieceModel
from reeldex.llm.simhash import mark_near_duplicates
from reeldex.llm.substring_dedup import drop_repeated_passages
from reeldex.workspace import repartition_small_input

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    digest = sha2(
        regexp_replace(text_or_empty(col("text")), WHITESPACE_PATTERN, ""), 256
    )
    marked = mark_exact_duplicates(
        _read_documents(spark, data_dir).withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label neighbours at cosine similarity >= 0.93, and its component."""
    marked = mark_similar_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), min_cosine=0.93
    )
    return marked.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and return word counts and a digest per document."""
    cleaned = drop_repeated_passages(_read_documents(spark, data_dir), window=20)
    normalised_text = trim(regexp_replace("text", WHITESPACE_PATTERN, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, and return line counts and a digest per document."""
    cleaned = drop_common_lines(
        _read_documents(spark, data_dir), min_documents=10, min_length=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def audit_chat_examples(examples: DataFrame) -> DataFrame:
    """Parse formatted chat examples and summarise the turns and loss-target text of each ``conv_id``."""
    loss_text = substring(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = examples.withColumn(
        "turns", when(col("is_last"), chat.parse_turns(col("text")))
    ).select(
        "conv_id",
        struct("n_turns", chat.unescape(loss_text).alias("text")).alias("target"),
        when(col("is_last"), size("turns")).alias("n_turns"),
        sha2(array_join(turn_texts, ""), 256).alias("digest"),
        length("text").alias("characters"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        collect_list("digest")[0].alias("turns_sha256"),
        array_join(sort_array(collect_list("target"))["text"], "").alias("loss"),
        F.sum("characters").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    docs = _read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(text_or_empty(col("text")), 256)
    )
    decoded = piece_lattice.decode(piece_lattice.encode(docs, model), model)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded_sha256",
        (col("decoded_sha256") == col("text_sha256")).alias("round_trip"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_held_out(4)
    )
    predicted = LanguageModel.fit(docs.filter(~col("held_out"))).predict(docs)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences that match the corpus source mixture."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        _read_documents(spark, data_dir, "source"),
        tokenizer_path,
        end_id=END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its component at Hamming distance <= 2."""
    marked = mark_near_duplicates(
        _read_documents(spark, data_dir), shingle=3, max_distance=2
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return marked.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based n-gram model, holding out a seventh of them from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_held_out(7))
    model = ClassModel.fit(docs.filter(~col("held_out")))
    scored = model.score(docs).withColumn(
        "train_tokens", lit(model.n_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", *extra_cols
    )
    return repartition_small_input(docs, "doc_id")


def _is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to fold 2. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)

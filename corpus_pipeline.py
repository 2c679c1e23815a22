"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Null texts are dropped in the first stage and duplicate rows
in the third. Every stage accepts an empty table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from reeldex.llm.corpus import AliasedFrame
from reeldex.llm.language_id import LanguageModel
from reeldex.llm.line_dedup import drop_common_lines
from reeldex.llm.packing import pack_documents
from reeldex.llm.plans import END_OF_DOCUMENT, PACKING_TOKENIZER, tokenizer_file
from reeldex.llm.simhash import drop_near_duplicates
from reeldex.llm.substring_dedup import drop_repeated_passages
from reeldex.workspace import new_scratch_path, save_table, repartition_small_input

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for a language in the ``lang`` column.

    Texts with no letters are dropped. If no document is labeled, there is no training data and the
    input is returned unchanged.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs
    aliased = _alias_input_columns(docs)
    return aliased.restore(
        model.predict(aliased.rows).filter(col("score") >= MIN_LANGUAGE_SCORE)
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents left blank as a result."""
    aliased = _alias_input_columns(docs)
    return _apply_cleaned_text(
        aliased, drop_common_lines(aliased.rows, min_documents=10), col("n_dropped") > 0
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by SimHash Hamming distance <= 2."""
    aliased = _alias_input_columns(docs)
    return aliased.restore(
        drop_near_duplicates(aliased.rows, shingle=3, max_distance=2)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and drop documents left blank as a result."""
    aliased = _alias_input_columns(docs)
    return _apply_cleaned_text(
        aliased, drop_repeated_passages(aliased.rows, window=20), col("n_removed") > 0
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that preserve the source distribution.

    Returns one row per sequence segment, with its token ids.
    """
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    segments_df = pack_documents(
        repartition_small_input(docs, "doc_id"), tokenizer, end_id=END_OF_DOCUMENT
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` of a folder. Each result is a table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _alias_input_columns(docs: DataFrame) -> AliasedFrame:
    """Alias the input columns so that an operator's output columns cannot overwrite them."""
    return AliasedFrame(
        repartition_small_input(docs, "doc_id"), doc_id=col("doc_id"), text=col("text")
    )


def _apply_cleaned_text(
    aliased: AliasedFrame, cleaned_df: DataFrame, is_changed: Column
) -> DataFrame:
    """Apply the cleaned text, drop documents that became blank and recompute ``n_chars`` if present."""
    docs = aliased.restore(
        cleaned_df.filter(~is_changed | col("text").rlike(r"\S")), text=col("text")
    )
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )

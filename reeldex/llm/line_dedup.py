"""Line-level deduplication that removes boilerplate lines shared by many documents."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from reeldex.functions.evaluation import prevent_filter_pushdown
from reeldex.llm.corpus import DOC_KEY, Corpus
from reeldex.llm.staging import materialize, materialize_for_join


def drop_common_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_length: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove common lines from every text, and add ``n_lines`` and ``n_dropped``.

    Lines are compared by a normalised key, with ASCII whitespace trimmed and A-Z lowercased. A line is
    dropped if its key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. The remaining lines keep their original content and order. Only 128-bit hashes of the
    keys are counted and joined, so the lines themselves are never shuffled.

    Null or empty text is treated as one empty line, and a null id is treated as a regular id. Rows with
    the same id and text count as one document, but each is returned. Other columns are preserved unless
    an output column has the same name. Empty input returns an empty result.
    """
    corpus = Corpus(docs, id_col, text_col)
    lines = corpus.texts.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(whitespace)))
    digest = unhex(md5(_ascii_lower(col("line")))).alias("digest")
    line_hashes = materialize(
        stripped.filter(length("line") >= min_length).select(
            *DOC_KEY, "position", digest
        )
    )

    doc_frequencies = line_hashes.groupBy("digest").agg(
        count_distinct(*DOC_KEY).alias("documents")
    )
    common_digests = materialize_for_join(
        doc_frequencies.filter(col("documents") >= min_documents).select("digest")
    )
    dropped_positions = (
        line_hashes.join(common_digests, "digest")
        .groupBy(*DOC_KEY)
        .agg(collect_set("position").alias("dropped"))
    )

    annotated = corpus.rows.join(
        materialize_for_join(dropped_positions), DOC_KEY, "left"
    ).withColumns(
        {
            "lines": prevent_filter_pushdown(split(corpus.text, "\n")),
            "dropped": coalesce("dropped", array()),
        }
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return corpus.restore(
        annotated,
        **{
            text_col: array_join(
                transform(retained_positions, lambda position: col("lines")[position]),
                "\n",
            )
        },
        n_lines=size("lines").cast("long"),
        n_dropped=size("dropped").cast("long"),
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )

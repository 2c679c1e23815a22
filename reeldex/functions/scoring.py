"""BM25 relevance scoring (Robertson and Zaragoza, 2009), with exact field lengths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

K1 = 1.2
B = 0.75

# Scores are rounded before comparison so that floating-point summation order cannot change a ranking.
RANKING_DECIMALS = 6


def inverse_document_frequency(doc_freq: Column, doc_count: Column) -> Column:
    """Return the IDF of a term found in ``doc_freq`` of a field's ``doc_count`` entries; always positive."""
    return log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25(idf: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    """Return the BM25 score of a term that occurs ``tf`` times in a field of ``dl`` terms."""
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / avgdl))


def round_for_ranking(score_col: str) -> Column:
    """Round a score column to the precision used for ranking."""
    return F.round(score_col, RANKING_DECIMALS)


def relevance_order() -> list[Column]:
    """Return the sort order for hits: score descending, then id ascending."""
    return [round_for_ranking("score").desc(), col("id")]

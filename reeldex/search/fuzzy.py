"""Fuzzy expansion of possibly misspelled query terms to indexed terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, least, sequence

from reeldex.functions.edit_distance import (
    max_edits_for_term,
    edit_distance,
    indexed_term_keys,
    query_term_keys,
)
from reeldex.functions.evaluation import built_once, prevent_filter_pushdown
from reeldex.operators.pruning import build_pushdown_filter
from reeldex.operators.ranking import top_n_per_group
from reeldex.search.index import SearchIndex
from reeldex.workspace import (
    broadcast_if_small,
    materialize_with_metrics,
    materialize_for_join,
    size_in_bytes,
    repartition_across_cores,
)

MAX_EXPANSIONS = 50


def spelling_keys(terms: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` and join ``key`` used to find fuzzy match candidates."""
    keys = explode(array_distinct(built_once(indexed_term_keys, "term")))
    return repartition_across_cores(terms.select("term").distinct(), "term").select(
        keys.alias("key"), "term"
    )


def expand_terms(query_terms: DataFrame, index: SearchIndex) -> DataFrame:
    """Expand each distinct ``field, query_term`` to the closest terms within its maximum edit distance.

    Each expansion has a ``distance``, a ``boost`` that decreases with distance, a ``df``, and a
    ``blended_df``, the maximum df among the retained expansions. Scoring with the blended value
    prevents a rare typo from outranking the common word.
    """
    query_term = col("query_term")
    term = col("term")
    query_length = F.length("query_term")
    distinct_terms = query_terms.select("field", "query_term").distinct()
    query_keys = distinct_terms.withColumn(
        "key", explode(built_once(query_term_keys, "query_term"))
    )
    query_keys, metrics = materialize_with_metrics(
        query_keys, size=size_in_bytes(*query_keys.columns), n=count("*")
    )
    if index.spelling_keys:
        index_keys = index.spelling_keys.filter(
            build_pushdown_filter(query_keys, "key", metrics["n"])
        )
    else:
        index_keys = spelling_keys(_filter_by_term_length(index.dictionary, query_keys))
    matches = (
        index_keys.join(broadcast_if_small(query_keys, metrics["size"]), "key")
        .select("field", "query_term", "term")
        .distinct()
        .withColumn(
            "distance",
            prevent_filter_pushdown(built_once(edit_distance, "query_term", "term")),
        )
        .filter(col("distance") <= max_edits_for_term(query_term))
    )
    indexed_matches = index.with_frequency(materialize_for_join(matches))
    expansions = top_n_per_group(
        indexed_matches, ["field", "query_term"], ["distance", "term"], MAX_EXPANSIONS
    )
    return expansions.select(
        "field",
        "query_term",
        "term",
        "distance",
        (1 - col("distance") / least(query_length, F.length(term))).alias("boost"),
        "df",
        F.max("df").over(Window.partitionBy("field", "query_term")).alias("blended_df"),
    )


def _filter_by_term_length(dictionary: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Keep terms whose length differs from a query term's by at most its maximum edit distance."""
    length = F.length("query_term")
    max_edits = max_edits_for_term(col("query_term"))
    lengths = query_terms.select(
        "field",
        explode(sequence(length - max_edits, length + max_edits)).alias("length"),
    )
    terms_with_length = dictionary.withColumn("length", F.length("term"))
    return terms_with_length.join(
        materialize_for_join(lengths.distinct()), ["field", "length"], "left_semi"
    )

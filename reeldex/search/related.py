"""Find related films: more-like-this search on descriptions and title matching across catalogues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    lit,
    map_from_entries,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
)

from reeldex.functions.scoring import round_for_ranking
from reeldex.operators.ranking import top_n_per_group
from reeldex.search.index import SearchIndex, with_bm25_weight
from reeldex.search.results import Askers, Results
from reeldex.workspace import (
    broadcast_if_small,
    pin,
    materialize_for_join,
    repartition_small_input,
)

MAX_QUERY_TERMS = 25


def more_like_this(
    index: SearchIndex, seeds: DataFrame, field: str = "description"
) -> Results:
    """Find documents similar to each seed (``request_id, id, page_size``), excluding the seed itself.

    Each query consists of the seed document's top ``MAX_QUERY_TERMS`` terms by BM25 weight.
    """
    request_batch, _ = Askers.pin(
        seeds.withColumns({"search_key": col("id"), "supported": lit(True)})
    )
    seed_ids = broadcast_if_small(
        request_batch.rows.select("id"), request_batch.key_bytes
    )
    seed_postings = index.postings.filter(col("field") == field).join(
        seed_ids, "id", "left_semi"
    )
    term_stats = materialize_for_join(seed_postings).join(
        index.dictionary, ["field", "term"]
    )
    weights = with_bm25_weight(index.with_rarity(term_stats))
    top_terms = top_n_per_group(
        weights, ["id"], [round_for_ranking("weight").desc(), "term"], MAX_QUERY_TERMS
    )
    hits = (
        index.weigh(
            top_terms.select(col("id").alias("search_key"), "field", "term", "df")
        )
        .filter(col("id") != col("search_key"))
        .groupBy("search_key", "id")
        .agg(F.sum("weight").alias("score"))
    )
    return Results(request_batch, pin(hits))


def best_title_matches(index: SearchIndex, titles: DataFrame) -> DataFrame:
    """Match each ``row_id, title`` row to the documents whose title contains all of its terms.

    Returns the match count as ``total_hits``, and the ``best_id`` with its ``score``. Both sides may
    be large, so each is deduplicated and a query's two rarest terms serve as the blocking key.
    Blocking loses no matches, because any title with all the query terms also contains those two.
    """
    terms = sort_array(array_distinct(index.analyzer.terms("title"))).alias("terms")
    tokenized_titles = repartition_small_input(titles, "row_id").select("row_id", terms)
    queries = pin(
        tokenized_titles.withColumn("query", unhex(sha2(to_json("terms"), 256)))
    )
    dictionary = pin(
        index.dictionary.filter(col("field") == "title").drop("occurrences")
    )
    term_vectors = pin(_distinct_term_vectors(index.weigh(dictionary, prune=False)))

    keyed_queries = pin(
        _queries_by_blocking_key(
            queries.select("query", "terms").distinct(), dictionary
        )
    )
    candidates = keyed_queries.join(
        _titles_by_blocking_key(term_vectors, keyed_queries), ["first", "second"]
    ).join(term_vectors.withColumn("weights", map_from_entries("weights")), "id")
    # A term missing from the title has a null weight, which makes the whole sum null.
    score = aggregate(
        "terms", lit(0.0), lambda total, term: total + col("weights")[term]
    )
    best_match = F.min(
        struct(-round_for_ranking("score"), col("id").alias("best_id"), "score")
    )
    matches = (
        candidates.withColumn("score", score)
        .dropna(subset="score")
        .groupBy("query")
        .agg(F.sum("documents").alias("total_hits"), best_match.alias("best"))
        .select("query", "total_hits", "best.best_id", "best.score")
    )
    results = queries.join(materialize_for_join(matches), "query", "left")
    return results.drop("query", "terms").fillna({"total_hits": 0})


def _distinct_term_vectors(weighted_postings: DataFrame) -> DataFrame:
    """Return each distinct vector of term ``weights`` with its ``documents`` count and minimum ``id``."""
    return (
        weighted_postings.groupBy("id")
        .agg(sort_array(collect_list(struct("term", "weight"))).alias("weights"))
        .groupBy("weights")
        .agg(count("*").alias("documents"), F.min("id").alias("id"))
    )


def _queries_by_blocking_key(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Key each query by its two rarest terms (or its only term), dropping queries with unindexed terms."""
    sorted_terms = (
        queries.withColumn("needed", size("terms"))
        .select("query", "needed", explode("terms").alias("term"))
        .join(dictionary, "term")
        .groupBy("query", "needed")
        .agg(sort_array(collect_list(struct("df", "term")))["term"].alias("terms"))
        .filter(size("terms") == col("needed"))
    )
    first = get("terms", 0)
    second = get("terms", 1)
    return sorted_terms.withColumns(
        {"first": first, "second": coalesce(second, first)}
    ).drop("needed")


def _titles_by_blocking_key(term_vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Key each title by every pair of its terms that is the blocking key of some query.

    A key's second term is at least as frequent as its first, which limits fan-out for common terms.
    """
    paired_terms = materialize_for_join(
        queries.groupBy("first").agg(collect_set("second").alias("partners"))
    )
    terms = term_vectors.select("id", col("weights.term").alias("held")).withColumn(
        "first", explode("held")
    )
    second_term = explode(array_intersect("partners", "held")).alias("second")
    return terms.join(paired_terms, "first").select("id", "first", second_term)

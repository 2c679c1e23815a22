"""Query plans that run the saved search requests, either by query type or as one batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeldex.jobs.answers import with_stored_documents
from reeldex.operators.ranking import with_row_number
from reeldex.plans import inputs
from reeldex.schema import DOCUMENT_FIELDS, INDEXED_FIELDS, NESTED_FIELDS, ROOT_FIELDS
from reeldex.search import evaluation, matching, related
from reeldex.search.index import SearchIndex
from reeldex.search.results import Results, look_up_documents, with_documents
from reeldex.sources.tables import read_analyzer, read_table
from reeldex.workspace import new_scratch_path, save_table


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requests against a stored collection and index, and save the responses.

    Writes each page of hits joined with its documents, and returns one summary row per request.
    """
    output_dir = new_scratch_path(spark, "search")
    stored_df = inputs.create_loaded_sync(spark, data_dir).collection.read()
    index = inputs.create_stored_index(stored_df, read_analyzer(spark, data_dir)).read()
    results = matching.search(index, inputs.requests(spark, data_dir))
    pages_df = save_table(
        with_documents(results.pages(), stored_df), f"{output_dir}/hits"
    )
    return save_table(results.responses(pages_df), f"{output_dir}/responses")


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact hit count for each request, regardless of page size."""
    return _answer(spark, data_dir).totals().select("request_id", "total_hits")


def term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stored documents, by id, that hold the exact keyword of each ``term`` request."""
    collection = inputs.create_loaded_sync(spark, data_dir).collection
    pages_df = matching.look_up_terms(
        collection.read(), inputs.requests(spark, data_dir)
    ).pages()
    return with_stored_documents(pages_df, collection).select(
        "request_id", *DOCUMENT_FIELDS, "total_hits"
    )


def bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored document for each film id in the change feed, flagging ids that are not found."""
    collection = inputs.create_loaded_sync(spark, data_dir).collection
    changed_ids_df = read_table(spark, data_dir, "film_change").select("id").distinct()
    ids_df, stored_df = collection.pair_with_stored(changed_ids_df)
    return look_up_documents(ids_df, stored_df.select(*DOCUMENT_FIELDS))


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film's rank for each (query, film) pair in the click log, or the reason it is unranked."""
    index = inputs.index(spark, data_dir, evaluation.SEARCH_BOX_FIELDS)
    clicks_df = read_table(spark, data_dir, "search_click")
    outcomes_df, _ = evaluation.evaluate(
        index, inputs.load_base_documents(spark, data_dir), clicks_df
    )
    return outcomes_df


def match_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for the ``match`` requests, with their scores."""
    return _answer(spark, data_dir, "match", ROOT_FIELDS).all_hits()


def match_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for the ``match`` requests."""
    return _answer(spark, data_dir, "match", ROOT_FIELDS).pages()


def multi_match_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for the ``multi_match`` requests, scored by the best-matching field."""
    return _answer(spark, data_dir, "multi_match", ROOT_FIELDS).pages()


def fuzzy_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the query terms of each ``fuzzy`` request to indexed terms within the allowed edit distance."""
    index = inputs.index(spark, data_dir, ROOT_FIELDS)
    return matching.fuzzy_expansions(index, inputs.requests(spark, data_dir))


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for the typo-tolerant ``fuzzy`` requests."""
    return _answer(spark, data_dir, "fuzzy", ROOT_FIELDS).pages()


def all_fields_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for the ``query_string`` requests, which search all root fields."""
    return _answer(spark, data_dir, "query_string", ROOT_FIELDS).pages()


def nested_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for the ``nested`` requests, where all clauses must match the same person."""
    return _answer(spark, data_dir, "nested", NESTED_FIELDS).pages()


def bool_must_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for the ``must`` requests, where all clauses must match."""
    return _answer(spark, data_dir, "must", ROOT_FIELDS).pages()


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre facet counts for each request, computed over all its hits."""
    return _answer(spark, data_dir).facet(inputs.genres(spark, data_dir), "genre")


def search_sorted_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's page of hits sorted by title instead of relevance."""
    display_fields_df = inputs.load_base_documents(spark, data_dir).select(
        "id", "title", "imdb_rating"
    )
    return _answer(spark, data_dir).pages_sorted_by(display_fields_df, ["title"])


def sort_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all documents in raw (unanalyzed) title order, for pagination."""
    titles_df = inputs.load_base_documents(spark, data_dir).select("id", "title")
    return with_row_number(titles_df, ["title", "id"])


def match_extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog film that best matches the title of each extract row."""
    titles_df = (
        read_table(spark, data_dir, "film_extract").select("row_id", "title").distinct()
    )
    return related.best_title_matches(
        _build_film_index(spark, data_dir, "title"), titles_df
    )


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the films with the most similar descriptions for each request that looks up a film by id."""
    id_lookups_df = inputs.requests(spark, data_dir, "term").filter(
        col("field_name") == "id"
    )
    seeds_df = id_lookups_df.withColumnRenamed("query_text", "id")
    return related.more_like_this(
        _build_film_index(spark, data_dir, "description"), seeds_df
    ).pages()


def _build_film_index(spark: SparkSession, data_dir: str, field: str) -> SearchIndex:
    documents_df = inputs.load_base_documents(spark, data_dir)
    return SearchIndex.build(documents_df, read_analyzer(spark, data_dir), [field])


def _answer(
    spark: SparkSession,
    data_dir: str,
    kind: str | None = None,
    fields: Sequence[str] = INDEXED_FIELDS,
) -> Results:
    return matching.search(
        inputs.index(spark, data_dir, fields), inputs.requests(spark, data_dir, kind)
    )

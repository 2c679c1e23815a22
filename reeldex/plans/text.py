"""Text analysis plans for titles and descriptions: analyzer output, per-step changes and tuning reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from reeldex.functions.analyzer import POSSESSIVE_FIRST_STEPS, Analyzer
from reeldex.operators import vocabulary
from reeldex.operators.segments import segment_words
from reeldex.operators.sketches import estimate_frequent_terms
from reeldex.plans import inputs
from reeldex.search.index import build_postings, build_term_dictionary
from reeldex.sources.tables import read_analyzer, read_table
from reeldex.workspace import repartition_small_input


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms produced by the full analyzer chain for each title and description."""
    documents = inputs.load_base_documents(spark, data_dir)
    return vocabulary.analyze_text_fields(documents, read_analyzer(spark, data_dir))


def tokens_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw token and its position, before any analyzer step is applied."""
    return vocabulary.explode_tokens(
        inputs.load_base_documents(spark, data_dir), Analyzer(steps=())
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lowercased token and its position."""
    lowercase_analyzer = Analyzer(steps=("lowercase",))
    return vocabulary.explode_tokens(
        inputs.load_base_documents(spark, data_dir), lowercase_analyzer
    )


def unicode_word_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text on full Unicode word boundaries, returning token types and offsets."""
    return segment_words(
        vocabulary.unpivot_text_fields(inputs.load_base_documents(spark, data_dir))
    )


def lowercased_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens changed by lowercasing."""
    return _analyzer_step_changes(spark, data_dir, "lowercase")


def dropped_english_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens removed by the English stop word filter."""
    return _analyzer_step_changes(spark, data_dir, "english_stop")


def stemmed_english_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens changed by the English stemmer."""
    return _analyzer_step_changes(spark, data_dir, "english_stem")


def stripped_possessives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens changed by the possessive filter when it runs before the stemmer.

    In the default order the stemmer has already removed the "s", so the filter is a no-op.
    """
    analyzer = read_analyzer(spark, data_dir).with_steps(POSSESSIVE_FIRST_STEPS)
    return vocabulary.get_tokens_changed_by_step(
        inputs.load_base_documents(spark, data_dir), analyzer, "possessive"
    )


def dropped_russian_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens removed by the Russian stop word filter."""
    return _analyzer_step_changes(spark, data_dir, "russian_stop")


def stemmed_russian_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens changed by the Russian stemmer."""
    return _analyzer_step_changes(spark, data_dir, "russian_stem")


def stop_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed and the documents affected by each stop word."""
    documents = inputs.load_base_documents(spark, data_dir)
    stop_words = read_table(spark, data_dir, "stop_word")
    return vocabulary.count_stop_word_usage(
        documents, stop_words, read_analyzer(spark, data_dir)
    )


def stem_english_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stem and frequency of each Latin-script token, excluding stop words."""
    frequencies = vocabulary.count_token_frequencies(
        inputs.load_base_documents(spark, data_dir)
    )
    return vocabulary.compute_english_stems(frequencies, read_analyzer(spark, data_dir))


def stem_russian_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stem and frequency of each Russian token, excluding stop words."""
    frequencies = vocabulary.count_token_frequencies(
        inputs.load_base_documents(spark, data_dir)
    )
    return vocabulary.compute_russian_stems(frequencies, read_analyzer(spark, data_dir))


def misspelled_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos in descriptions and suggest a much more frequent term for each."""
    documents = inputs.load_base_documents(spark, data_dir)
    analyzer = read_analyzer(spark, data_dir)
    return vocabulary.find_likely_typos(
        build_term_dictionary(build_postings(documents, analyzer, ["description"]))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stop word candidates: terms with at least 0.1% of all term occurrences in descriptions."""
    terms = read_analyzer(spark, data_dir).terms("description")
    documents = repartition_small_input(
        inputs.load_base_documents(spark, data_dir), "id"
    )
    return estimate_frequent_terms(documents.select(explode(terms).alias("term")))


def _analyzer_step_changes(spark: SparkSession, data_dir: str, step: str) -> DataFrame:
    documents = inputs.load_base_documents(spark, data_dir)
    return vocabulary.get_tokens_changed_by_step(
        documents, read_analyzer(spark, data_dir), step
    )

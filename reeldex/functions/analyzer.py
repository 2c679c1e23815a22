"""Text analyzer that converts English and Russian text into search terms."""

from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reeldex.functions.evaluation import let
from reeldex.functions.stemming import porter_stem, russian_stem, strip_possessive

# Letters, numbers and underscores, optionally joined by single apostrophes or periods.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"

# The stemmer runs before the possessive filter and strips the "s", so "camp's" becomes "camp'".
DEFAULT_STEPS = (
    "lowercase",
    "english_stop",
    "english_stem",
    "possessive",
    "russian_stop",
    "russian_stem",
)
# With the possessive filter before the stemmer, "camp's" becomes "camp".
POSSESSIVE_FIRST_STEPS = (
    "lowercase",
    "english_stop",
    "possessive",
    "english_stem",
    "russian_stop",
    "russian_stem",
)

_TOKEN_TRANSFORMS = {
    "lowercase": lower,
    "english_stem": porter_stem,
    "possessive": strip_possessive,
    "russian_stem": russian_stem,
}


def tokens(text: Column) -> Column:
    """Tokenize text, preserving order and case. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(TOKEN_PATTERN), 0)


def lowercase_tokens(text: Column) -> Column:
    """Return lowercase tokens. Tokenization runs first because lowercasing can add combining marks."""
    return transform(tokens(text), lower)


def term_counts(terms: Column) -> Column:
    """Return the distinct elements of an array as structs of ``term`` and its frequency ``tf``.

    Run-length encoding the sorted array avoids a shuffle during indexing. Most arrays, such as names
    and keywords, have no duplicates and skip the counting.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        indices = transform(sorted_terms, lambda _, i: i)
        start_indices = F.filter(
            indices, lambda i: ~sorted_terms[i].eqNullSafe(get(sorted_terms, i - 1))
        )
        return let(
            start_indices,
            lambda run_starts: transform(
                run_starts,
                lambda start, run_index: struct(
                    sorted_terms[start].alias("term"),
                    (
                        coalesce(get(run_starts, run_index + 1), size(sorted_terms))
                        - start
                    ).alias("tf"),
                ),
            ),
        )

    def count_terms(sorted_terms: Column) -> Column:
        unit_counts = arrays_zip(
            sorted_terms.alias("term"),
            array_repeat(lit(1), size(sorted_terms)).alias("tf"),
        )
        return when(
            size(array_distinct(sorted_terms)) < size(sorted_terms),
            run_length_encode(sorted_terms),
        ).otherwise(unit_counts)

    return let(sort_array(terms), count_terms)


@dataclass(frozen=True)
class Analyzer:
    """English and Russian stop word lists, and the ordered steps applied after tokenization."""

    english_stop_words: tuple[str, ...] = ()
    russian_stop_words: tuple[str, ...] = ()
    steps: tuple[str, ...] = DEFAULT_STEPS

    def __post_init__(self) -> None:
        unknown_steps = set(self.steps) - set(DEFAULT_STEPS)
        if unknown_steps:
            raise ValueError(f"Unknown analysis steps: {sorted(unknown_steps)}")

    def with_steps(self, steps: tuple[str, ...]) -> "Analyzer":
        """Return a copy with the same stop words and the given steps."""
        return replace(self, steps=steps)

    def before(self, step: str) -> "Analyzer":
        """Return a copy with only the steps that precede ``step``."""
        return self.with_steps(self.steps[: self.steps.index(step)])

    def terms(self, text: Column | str) -> Column:
        """Analyze text into terms, preserving order and duplicates.

        The expression is cached when ``text`` is a column name.
        """
        return (
            _analyze_column(self, text)
            if isinstance(text, str)
            else self.apply(tokens(text))
        )

    def apply(self, words: Column) -> Column:
        """Apply the analysis steps to an array of tokens."""
        stop_words_by_step = {
            "english_stop": self.english_stop_words,
            "russian_stop": self.russian_stop_words,
        }
        for step in self.steps:
            if step in stop_words_by_step:
                words = _remove_stop_words(words, stop_words_by_step[step])
            else:
                words = transform(words, _TOKEN_TRANSFORMS[step])
        return words


@lru_cache(maxsize=32)
def _analyze_column(analyzer: Analyzer, name: str) -> Column:
    return analyzer.terms(col(name))


def _remove_stop_words(words: Column, stop_words: tuple[str, ...]) -> Column:
    return (
        F.filter(words, lambda word: ~word.isin(*stop_words)) if stop_words else words
    )

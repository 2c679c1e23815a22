"""The inverted index and the statistics used for ranking.

Scores are computed per *unit*: one root field of a document, or one nested field of one person in
a document. A *posting* records that a ``term`` occurs ``tf`` times in a unit ``(id, field, child)``
of length ``dl``. ``child`` is the person's id, or an empty string for a root field.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    flatten,
    floor,
    format_string,
    get,
    inline,
    lag,
    lit,
    log2,
    signum,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from reeldex.functions.analyzer import Analyzer, term_counts
from reeldex.functions.defaults import array_or_empty
from reeldex.functions.evaluation import built_once
from reeldex.functions.scoring import bm25, inverse_document_frequency
from reeldex.operators.pruning import build_pushdown_filter
from reeldex.schema import INDEXED_FIELDS, NESTED_FIELDS, PERSON_FIELDS, TEXT_FIELDS
from reeldex.workspace import (
    broadcast_if_small,
    broadcast_limit,
    new_scratch_path,
    pin,
    materialize_with_metrics,
    save_table,
    size_in_bytes,
    repartition_across_cores,
    repartition_small_input,
)

POSTING_KEY = ["id", "field", "child", "term"]

# Documents listing more people than this are analyzed across multiple tasks to avoid skew.
LARGE_CAST = 5000


def source_columns(fields: Sequence[str]) -> list[str]:
    """Return the document columns needed to index the given fields, with ``id`` first."""
    return list(dict.fromkeys(["id", *(field.split(".")[0] for field in fields)]))


def explode_keyword_values(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode the given keyword fields into one ``id, field, term`` row per value."""
    units = documents.select("id", inline(concat(*map(_keyword_units, fields))))
    return units.select("id", "field", explode("terms").alias("term"))


@lru_cache(maxsize=8)
def field_terms(analyzer: Analyzer) -> Column:
    """Return the terms of ``value``: analyzed if ``field`` is a text field, unchanged for a keyword field."""
    keyword_terms = array_compact(array("value"))
    return when(col("field").isin(TEXT_FIELDS), analyzer.terms("value")).otherwise(
        keyword_terms
    )


def build_postings(
    documents: DataFrame, analyzer: Analyzer, fields: Sequence[str] = INDEXED_FIELDS
) -> DataFrame:
    """Build postings, indexing each document within its partition unless it has a large cast."""
    projected = documents.select(*source_columns(fields))
    cast_sizes = [
        zeroifnull(size(name))
        for name in projected.columns
        if name.startswith(tuple(PERSON_FIELDS))
    ]
    if not cast_sizes:
        return _build_postings_per_document(projected, analyzer, fields)
    # The generator blocks filter pushdown, which would recompute the casts or give each branch its own shuffle.
    size_flag = inline(
        array(struct("id", (sum(cast_sizes) > LARGE_CAST).alias("is_large")))
    )
    flagged = projected.select(size_flag, *projected.columns[1:])
    small_docs = flagged.filter(~col("is_large"))
    large_docs = flagged.filter("is_large")
    return _build_postings_per_document(small_docs, analyzer, fields).union(
        _build_postings_per_value(large_docs, analyzer, fields)
    )


def _build_postings_per_document(
    documents: DataFrame, analyzer: Analyzer, fields: Sequence[str]
) -> DataFrame:
    """Build postings per document, analyzing each name once for both its nested and root units."""
    value_lists = repartition_small_input(documents, "id").select(
        "id", inline(_value_lists(tuple(fields)))
    )
    units = value_lists.withColumn("terms", _terms_per_value(analyzer)).select(
        "id", inline(_value_list_units())
    )
    terms, length = col("terms"), size("terms")
    may_have_duplicates = (length > 2) | (get(terms, 0) == get(terms, 1))
    counts = when(may_have_duplicates, built_once(term_counts, "terms"))
    singleton_counts = arrays_zip(
        terms.alias("term"), array_repeat(lit(1), length).alias("tf")
    )
    # Compute the length before exploding, or every posting would carry a copy of its unit's terms array.
    units_with_counts = units.withColumns({"dl": length.cast("long"), "counts": counts})
    postings = units_with_counts.select(
        "id", "field", "child", inline(coalesce("counts", singleton_counts)), "dl"
    )
    return postings.withColumn("tf", col("tf").cast("long"))


def _build_postings_per_value(
    documents: DataFrame, analyzer: Analyzer, fields: Sequence[str]
) -> DataFrame:
    """Build postings by repartitioning individual values across tasks and summing partial counts per unit."""
    units = documents.select("id", inline(concat(*map(_keyword_units, fields))))
    values = repartition_across_cores(
        units.select("id", "field", "child", explode("terms").alias("value")), "value"
    )
    terms = values.withColumn("term", explode(field_terms(analyzer)))
    counts = terms.groupBy(POSTING_KEY).agg(count("*").alias("tf"))
    unit_key = POSTING_KEY[:-1]
    return counts.join(counts.groupBy(unit_key).agg(F.sum("tf").alias("dl")), unit_key)


def _field_values(field: str) -> Column:
    column, _, subfield = field.partition(".")
    if column in PERSON_FIELDS:
        return array_or_empty(col(column)[subfield])
    return (
        array_or_empty(col(column))
        if column.endswith(("genres", "_names"))
        else array(column)
    )


def _child_ids(field: str) -> Column:
    ids = _field_values(f"{field.partition('.')[0]}.id")
    return transform(
        ids, lambda person_id, i: coalesce(person_id, format_string("#%d", i))
    )


def _unit_struct(field: Column, child: Column, terms: Column) -> Column:
    return struct(field.alias("field"), child.alias("child"), terms.alias("terms"))


@cache
def _keyword_units(field: str) -> Column:
    if field not in NESTED_FIELDS:
        return array(_unit_struct(lit(field), lit(""), _field_values(field)))
    return zip_with(
        _child_ids(field),
        _field_values(field),
        lambda child, value: _unit_struct(lit(field), child, array(value)),
    )


@cache
def _value_lists(fields: tuple[str, ...]) -> Column:
    """Return an array of structs holding the ``values`` of a ``root`` field, a ``nested`` field, or both."""

    def build_value_list(field: str, root: Column, nested: str | None = None) -> Column:
        children = _child_ids(nested) if nested else array().cast("array<string>")
        columns = {
            "root": root,
            "nested": lit(nested),
            "children": children,
            "values": _field_values(field),
        }
        aliased_columns = (column.alias(name) for name, column in columns.items())
        return struct(*aliased_columns, lit(field in TEXT_FIELDS).alias("is_text"))

    nested_to_root = {f"{role}.name": f"{role}_names" for role in PERSON_FIELDS}
    nested_to_root = {
        nested: root
        for nested, root in nested_to_root.items()
        if nested in fields and root in fields
    }
    value_lists = []
    for field in fields:
        if root := nested_to_root.get(field):
            # The root and nested names can differ only in a submitted document.
            names_match = _field_values(field) == _field_values(root)
            value_lists.append(build_value_list(field, when(names_match, root), field))
            value_lists.append(when(~names_match, build_value_list(root, lit(root))))
        elif field in NESTED_FIELDS:
            value_lists.append(build_value_list(field, lit(None), field))
        elif field not in nested_to_root.values():
            value_lists.append(build_value_list(field, lit(field)))
    return array(*value_lists)


@lru_cache(maxsize=8)
def _terms_per_value(analyzer: Analyzer) -> Column:
    keyword_terms = transform("values", lambda value: array_compact(array(value)))
    return when(col("is_text"), transform("values", analyzer.terms)).otherwise(
        keyword_terms
    )


@cache
def _value_list_units() -> Column:
    nested_units = transform(
        "children", lambda child, i: _unit_struct(col("nested"), child, col("terms")[i])
    )
    root_unit = _unit_struct(
        col("root"), lit(""), when(col("root").isNotNull(), flatten("terms"))
    )
    return array_append(nested_units, root_unit)


def build_term_dictionary(postings: DataFrame) -> DataFrame:
    """Count the units containing each term (``df``) and its total ``occurrences``, per field.

    A posting with a negative ``tf`` is a retraction, so this can also aggregate a delta.
    """
    doc_freq = F.sum(signum("tf").cast("long"))
    return postings.groupBy("field", "term").agg(
        doc_freq.alias("df"), F.sum("tf").alias("occurrences")
    )


def build_length_stats(postings: DataFrame) -> DataFrame:
    """Count the total ``terms`` per field and unit length ``dl``.

    This small table gives the number of units without a distinct count, and it is additive, so it
    can be updated incrementally.
    """
    return postings.groupBy("field", "dl").agg(F.sum("tf").alias("terms"))


def build_dictionary_with_doc_counts(postings: DataFrame) -> DataFrame:
    """Build the term dictionary with an additional count of distinct ``documents`` per term.

    Partitioning by id keeps a document's postings adjacent, so the repeated id compresses well in the shuffle.
    """
    previous_term = lag("term").over(Window.partitionBy("id", "field").orderBy("term"))
    flagged = postings.repartition("id").withColumn(
        "is_first", ~previous_term.eqNullSafe(col("term"))
    )
    return flagged.groupBy("field", "term").agg(
        count("*").alias("df"),
        count_if("is_first").alias("documents"),
        F.sum("tf").alias("occurrences"),
    )


def with_bm25_weight(postings: DataFrame) -> DataFrame:
    """Replace the ``tf, dl, idf, avgdl`` columns with the BM25 ``weight`` computed from them."""
    input_columns = ["idf", "tf", "dl", "avgdl"]
    return postings.withColumn("weight", bm25(*map(col, input_columns))).drop(
        *input_columns
    )


def diff_postings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the postings that were added or removed, or whose ``tf`` or ``dl`` changed."""

    def add_suffix(postings: DataFrame, suffix: str) -> DataFrame:
        return postings.withColumnsRenamed({"tf": f"tf_{suffix}", "dl": f"dl_{suffix}"})

    joined = add_suffix(before, "before").join(
        add_suffix(after, "after"), POSTING_KEY, "full"
    )
    is_unchanged = equal_null("tf_before", "tf_after") & equal_null(
        "dl_before", "dl_after"
    )
    return joined.filter(~is_unchanged)


def diff_document_frequencies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the terms whose ``df`` differs between two dictionaries, using 0 for missing terms."""

    def select_doc_freq(dictionary: DataFrame, alias: str) -> DataFrame:
        return dictionary.select("field", "term", col("df").alias(alias))

    joined = select_doc_freq(before, "df_before").join(
        select_doc_freq(after, "df_after"), ["field", "term"], "full"
    )
    return joined.fillna(0).filter(col("df_before") != col("df_after"))


@dataclass(frozen=True)
class SearchIndex:
    """Postings, term dictionary, length statistics, and the analyzer used for both indexing and queries.

    ``postings_matching`` is an optional, cheaper lookup of the postings for given ``field, term`` rows.
    ``spelling_keys`` holds the stored keys for fuzzy search.
    """

    analyzer: Analyzer
    postings: DataFrame
    dictionary: DataFrame
    lengths: DataFrame
    postings_matching: Callable[[DataFrame], DataFrame] | None = None
    spelling_keys: DataFrame | None = None

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        analyzer: Analyzer,
        fields: Sequence[str] = INDEXED_FIELDS,
    ) -> "SearchIndex":
        """Build a temporary index for the current application. Use ``StoredIndex`` for a persistent one."""
        postings_path = new_scratch_path(documents.sparkSession, "postings")
        postings = save_table(
            build_postings(documents, analyzer, fields), postings_path
        )
        return cls(
            analyzer,
            postings,
            build_term_dictionary(postings),
            build_length_stats(postings),
        )

    def field_sizes(self) -> DataFrame:
        """Return ``units``, ``total_terms``, ``avgdl`` and ``max_dl`` for each field."""
        unit_count = F.sum(expr("terms div dl"))
        return self.lengths.groupBy("field").agg(
            unit_count.alias("units"),
            F.sum("terms").alias("total_terms"),
            (F.sum("terms") / unit_count).alias("avgdl"),
            F.max("dl").alias("max_dl"),
        )

    def field_statistics(self) -> DataFrame:
        """Return the field sizes along with each field's ``distinct_terms`` count."""
        vocabulary_sizes = self.dictionary.groupBy("field").agg(
            count("*").alias("distinct_terms")
        )
        return self.field_sizes().join(vocabulary_sizes, "field")

    def with_frequency(self, terms: DataFrame) -> DataFrame:
        """Add ``df`` to materialized ``field, term`` rows, dropping terms that are not in the index."""
        # If the dictionary is computed on the fly, the semi-join avoids aggregating unrelated terms.
        matched_terms = self.dictionary.join(terms, ["field", "term"], "left_semi")
        return terms.join(matched_terms.drop("occurrences"), ["field", "term"])

    def with_rarity(self, terms: DataFrame) -> DataFrame:
        """Add the ``idf`` and ``avgdl`` scoring columns to rows that have a ``field`` and a ``df``."""
        # Safe to broadcast: there is only one row per indexed field.
        sizes = broadcast(self.field_sizes().select("field", "units", "avgdl"))
        idf = inverse_document_frequency(col("df"), col("units"))
        return terms.join(sizes, "field").withColumn("idf", idf).drop("units")

    def weigh(self, terms: DataFrame, prune: bool = True) -> DataFrame:
        """Return the postings for the given ``field, term, df`` rows, each with its BM25 ``weight``.

        Other input columns are passed through. If the terms are small enough to broadcast, the postings
        are scanned without a shuffle. With ``prune``, the terms are also pushed down as a scan filter.
        """
        terms_with_idf = self.with_rarity(terms).drop("df")
        materialized, metrics = materialize_with_metrics(
            terms_with_idf,
            size=size_in_bytes(*terms_with_idf.columns),
            terms=count("*"),
        )
        lookup_terms = broadcast_if_small(materialized, metrics["size"])
        postings = self.postings
        if self.postings_matching:
            postings = self.postings_matching(lookup_terms.select("field", "term"))
        if prune:
            postings = postings.filter(
                build_pushdown_filter(
                    materialized, "term", metrics["terms"], within="field"
                )
            )
        return with_bm25_weight(postings.join(lookup_terms, ["field", "term"]))

    def weights(self) -> DataFrame:
        """Return the key and BM25 ``weight`` of every posting.

        The most frequent terms account for most postings. As many of them as fit are broadcast, so
        only the postings of the remaining terms are shuffled.
        """
        join_keys = ["field", "term"]
        terms = pin(self.dictionary.drop("occurrences"))
        is_common = col("df") > _broadcast_df_threshold(terms)
        common_terms = broadcast(terms.filter(is_common))
        rare_postings = self.postings.join(common_terms, join_keys, "left_anti").join(
            terms.filter(~is_common), join_keys
        )
        postings_with_idf = self.with_rarity(
            self.postings.join(common_terms, join_keys).unionByName(rare_postings)
        )
        return with_bm25_weight(postings_with_idf).select(*POSTING_KEY, "weight")


def _broadcast_df_threshold(terms: DataFrame) -> int:
    """Return a ``df`` threshold above which all terms fit in a broadcast. Collects one row per log2 bucket."""
    buckets = terms.groupBy(floor(log2("df"))).agg(
        F.max("df"), size_in_bytes(*terms.columns)
    )
    remaining_bytes = broadcast_limit(terms.sparkSession)
    for _, max_doc_freq, bucket_bytes in sorted(buckets.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - bucket_bytes) < 0:
            return max_doc_freq
    return 0

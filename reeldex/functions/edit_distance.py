"""Edit distance between terms, and join keys that find similar terms without a cross join.

An edit inserts, deletes or substitutes one code point, or transposes two adjacent ones (optimal
string alignment). The keys follow Bocek et al., "Fast Similarity Search in Large Dictionaries"
(2007), and Li et al., "Pass-Join" (2011).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    concat,
    flatten,
    greatest,
    least,
    levenshtein,
    lit,
    md5,
    nullif,
    regexp_extract_all,
    reverse,
    sequence,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from reeldex.functions.evaluation import let

MAX_EDITS = 2

# The number of deletion keys is quadratic in term length, so terms this long or longer use segment keys.
_LONG_TERM_LENGTH = 12
_BLOCK_SIZE = 64


def max_edits_for_term(term: Column) -> Column:
    """Return the edits allowed for a query term: 0 up to two characters, 1 up to five, otherwise 2."""
    length = F.length(term)
    return when(length <= 2, 0).when(length <= 5, 1).otherwise(MAX_EDITS)


def edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance between two terms, or null if it exceeds two.

    Spark's ``levenshtein`` counts a transposition as two edits. With at most two edits, a
    transposition can only occur at the first or last mismatch, so those are undone before
    measuring the remainder.
    """

    def min_distance(first_undone: Column) -> Column:
        last_undone = _undo_first_transposition(
            _reverse_pair(_make_pair(left, right, lit(0)))
        )
        both_undone = _undo_first_transposition(_reverse_pair(first_undone))
        costs = transform(
            array(
                _make_pair(left, right, lit(0)), first_undone, last_undone, both_undone
            ),
            _pair_distance,
        )
        return array_min(costs)

    distance = let(
        _undo_first_transposition(_make_pair(left, right, lit(0))), min_distance
    )
    return let(distance, lambda edits: when(edits <= MAX_EDITS, edits))


def _make_pair(left: Column, right: Column, swaps: Column) -> Column:
    return struct(left.alias("left"), right.alias("right"), swaps.alias("swaps"))


def _reverse_pair(pair: Column) -> Column:
    return _make_pair(reverse(pair["left"]), reverse(pair["right"]), pair["swaps"])


def _pair_distance(pair: Column) -> Column:
    return (
        nullif(levenshtein(pair["left"], pair["right"], MAX_EDITS), lit(-1))
        + pair["swaps"]
    )


def _undo_first_transposition(pair: Column) -> Column:
    """Return the suffixes after the first mismatch if it is a transposition, else the pair unchanged."""
    left, right = pair["left"], pair["right"]
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )

    def undo_at(pos: Column) -> Column:
        bigram = substr(left, pos, lit(2))
        is_transposed = (
            (pos > 0)
            & (F.length(bigram) == 2)
            & (reverse(bigram) == substr(right, pos, lit(2)))
        )
        suffix_pair = _make_pair(
            substr(left, pos + 2), substr(right, pos + 2), pair["swaps"] + 1
        )
        return when(is_transposed, suffix_pair).otherwise(pair)

    return let(array_position(char_matches, False).cast("int"), undo_at)


def _transform_range(
    first: Column, last: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each integer from ``first`` to ``last`` inclusive; empty if ``first > last``."""
    numbers = when(first <= last, sequence(first, last)).otherwise(array())
    return transform(numbers, func)


def _deletion_keys(term: Column, max_edits: Column) -> Column:
    """Return hashes of the term and of every variant with up to ``max_edits`` characters deleted.

    Deleting past the last character is a no-op, which covers variants with fewer deletions. The
    second deletion never precedes the first, so each pair of positions is generated once.
    """

    def delete_char(word: Column, pos: Column) -> Column:
        return concat(F.left(word, pos), substr(word, pos + 2))

    def map_positions(
        word: Column,
        start: Column,
        deletion_number: int,
        func: Callable[[Column], Column],
    ) -> Column:
        end = F.length(word)
        return _transform_range(
            when(max_edits >= deletion_number, start).otherwise(end), end, func
        )

    def hash_variants(first_pos: Column) -> Column:
        return let(
            delete_char(term, first_pos),
            lambda variant: map_positions(
                variant,
                first_pos,
                2,
                lambda second_pos: xxhash64(delete_char(variant, second_pos)),
            ),
        )

    return flatten(map_positions(term, lit(0), 1, hash_variants))


def _segment_keys(text: Column, length: Column, offset: Column) -> Column:
    """Return keys for the three segments of a term of ``length``, read from ``text`` at ``offset``.

    Adjacent segments are separated by one character, so even a transposition affects only one of
    them and two edits always leave one intact.
    """
    width = ((length - MAX_EDITS) / (MAX_EDITS + 1)).cast("int")
    return _transform_range(
        lit(0),
        lit(MAX_EDITS),
        lambda n: xxhash64(
            length, n, substr(text, n * (width + 1) + 1 + offset, width)
        ),
    )


def indexed_term_keys(term: Column) -> Column:
    """Return join keys for a vocabulary term. Every query term that can match it shares at least one."""
    length = F.length(term)
    deletion_keys = _deletion_keys(term, max_edits_for_term(term))
    return when(length < _LONG_TERM_LENGTH, deletion_keys).otherwise(
        _segment_keys(term, length, lit(0))
    )


def query_term_keys(term: Column) -> Column:
    """Return join keys that match every term within the query term's edit limit, plus some false positives."""
    length = F.length(term)
    max_edits = max_edits_for_term(term)
    short_term_keys = when(
        length - max_edits < _LONG_TERM_LENGTH, _deletion_keys(term, max_edits)
    )
    long_term_keys = _transform_range(
        greatest(length - max_edits, lit(_LONG_TERM_LENGTH)),
        length + max_edits,
        lambda candidate_length: flatten(
            _transform_range(
                -max_edits,
                max_edits,
                lambda offset: _segment_keys(term, candidate_length, offset),
            )
        ),
    )
    return array_distinct(
        concat(coalesce(short_term_keys, array()), flatten(long_term_keys))
    )


def one_edit_keys(term: Column) -> Column:
    """Return keys such that two distinct terms share one if and only if they are one edit apart.

    A key encodes the prefix and suffix around a gap of at most one character, or around two
    characters in either order. All terms with the same key are therefore within one edit of each
    other, so a group can be aggregated instead of expanded into pairs. Keys are 128-bit hashes,
    each computed in constant time because full blocks of text are covered by a running digest.
    """

    def build_keys(term_blocks: Column) -> Column:
        forward_blocks = term_blocks["front"]
        reversed_blocks = term_blocks["back"]
        length = term_blocks["length"]

        def build_key(prefix_len: Column, gap: int, middle: Column) -> Column:
            parts = (
                *_prefix_key(forward_blocks, prefix_len),
                middle,
                *_prefix_key(reversed_blocks, length - prefix_len - gap),
            )
            return struct(
                xxhash64(*parts).alias("high"),
                xxhash64(prefix_len, *parts).alias("low"),
            )

        def sorted_bigram(prefix_len: Column) -> Column:
            bigram = substr(
                _block_at(forward_blocks, prefix_len)["text"],
                prefix_len % _BLOCK_SIZE + 1,
                lit(2),
            )
            return least(bigram, reverse(bigram))

        start, empty = lit(0), lit("")
        return concat(
            _transform_range(
                start, length, lambda prefix_len: build_key(prefix_len, 0, empty)
            ),
            _transform_range(
                start, length - 1, lambda prefix_len: build_key(prefix_len, 1, empty)
            ),
            _transform_range(
                start,
                length - 2,
                lambda prefix_len: build_key(prefix_len, 2, sorted_bigram(prefix_len)),
            ),
        )

    block_columns = _split_into_blocks(term).alias("front"), _split_into_blocks(
        reverse(term)
    ).alias("back")
    return let(struct(*block_columns, F.length(term).alias("length")), build_keys)


def _split_into_blocks(text: Column) -> Column:
    """Split text into structs of ``text`` (a block plus the next character) and ``before`` (a prefix digest)."""

    def append_block(acc: Column, block: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        prefix_digest = coalesce(
            md5(concat(previous["before"], F.left(previous["text"], lit(_BLOCK_SIZE)))),
            lit(""),
        )
        return array_append(
            acc, struct(prefix_digest.alias("before"), block.alias("text"))
        )

    block_texts = regexp_extract_all(
        text, lit(f"(?s)(?=(.{{0,{_BLOCK_SIZE + 1}}})).{{0,{_BLOCK_SIZE}}}"), 1
    )
    return aggregate(
        block_texts,
        array().cast("array<struct<before:string,text:string>>"),
        append_block,
    )


def _block_at(blocks: Column, pos: Column) -> Column:
    return blocks[(pos / _BLOCK_SIZE).cast("int")]


def _prefix_key(blocks: Column, length: Column) -> tuple[Column, Column]:
    """Return the digest and partial block that together identify the first ``length`` characters."""
    block = _block_at(blocks, length)
    return block["before"], F.left(block["text"], length % _BLOCK_SIZE)

"""SentencePiece decoding, and encoding via a relational lattice over the distinct words of a corpus.

A word is the text between two boundaries that no piece can span, so words can be encoded independently
without changing the result. Each word's substrings are joined to the piece table, the resulting edges
are grouped by word, and a single higher-order aggregate reduces them to the Viterbi path. The few words
that are too long for that aggregate fall back to the SentencePiece library, within the same tasks.
"""

import json
from base64 import b64encode
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_insert,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    get,
    getbit,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    sequence,
    shiftright,
    size,
    sort_array,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from reeldex.functions.evaluation import let, prevent_filter_pushdown
from reeldex.llm import arrays
from reeldex.llm.corpus import DOC_KEY, Corpus, AliasedFrame, text_or_empty
from reeldex.llm.lexicon import (
    MAX_HEAD_WORDS,
    collect_head,
    count_words,
    look_up_rare,
    rank_words,
    rare_words,
    broadcast_head,
    unpack_ranks,
)
from reeldex.llm.piece_model import (
    LENGTH_UNIT,
    MAX_WORD_LENGTH,
    RANK_UNIT,
    START_UNIT,
    PieceModel,
    encode_with_sentencepiece,
)
from reeldex.llm.staging import materialize
from reeldex.workspace import repartition_across_cores

_RANK_BYTES_PER_BATCH = 1024 * 1024
_PATH_BITS = 63


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    head_words: int = MAX_HEAD_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each text. ``decode`` restores the text exactly.

    The ids match the SentencePiece library's, except that a literal ``▁`` is encoded as bytes
    instead of being treated as a space. ``head_words`` limits the size of the broadcast vocabulary.

    Null or empty text produces no ids, and a null document id needs no special handling. Every row gets
    a result, including duplicates. Invalid UTF-8 bytes are read as U+FFFD. Other columns pass through,
    but an existing ``ids`` column is replaced. Empty input produces an empty result.
    """
    corpus = Corpus(docs, id_col, text_col)
    sc = docs.sparkSession.sparkContext
    pretokenize = partial(
        _pretokenize, prefix=model.prefix, separable=model.separable_bytes()
    )
    vocabulary = materialize(
        encode_words(count_words(corpus.texts, pretokenize), model)
    )
    head = collect_head(vocabulary, head_words)

    head_broadcast = broadcast_head(docs, head["word"])
    with_rare_words = corpus.rows.withColumn(
        "rare", rare_words(corpus.text, pretokenize, head_broadcast)
    )
    with_ranks = corpus.rows.withColumn(
        "ranks", rank_words(corpus.text, pretokenize, head_broadcast)["ranks"]
    )
    with_rare_ids = with_ranks.join(
        look_up_rare(with_rare_words, vocabulary, col("ids")), DOC_KEY, "left"
    )
    gather_ids = partial(_gather_ids, head_ids=sc.broadcast(head["ids"]))
    ids = arrays.blockwise_udf(gather_ids, "array<int>", _RANK_BYTES_PER_BATCH)(
        "ranks", "rare_values"
    )
    return corpus.restore(with_rare_ids, ids=ids)


def decode(encoded: DataFrame, model: PieceModel, *, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text for each array of ids.

    Null ids, control ids and out-of-vocabulary ids are skipped, and a null array decodes to an empty
    string. Invalid UTF-8 bytes become U+FFFD. Other columns pass through.
    """
    surfaces_json = json.dumps(
        [b64encode(surface).decode() for surface in model.surfaces.tolist()]
    )
    surfaces = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")
    raw_text = array_join(
        transform(ids_col, lambda piece_id: get(surfaces, piece_id)), ""
    )
    aliased = AliasedFrame(encoded, text=make_valid_utf8(text_or_empty(raw_text)))
    prefix_length = when(
        col("text").startswith(model.prefix), len(model.prefix)
    ).otherwise(0)
    decoded = substr(col("text").cast("binary"), prefix_length + 1).cast("string")
    return aliased.restore(aliased.rows, decoded=decoded)


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``ids`` of the best lattice path for each ``word``. Words must be distinct and non-empty."""
    indexed_pieces = pa.table(
        {"known": model.pieces["piece"], "row": np.arange(len(model.pieces))}
    )
    pieces = broadcast(words.sparkSession.createDataFrame(indexed_pieces))
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    valid_word = make_valid_utf8("word")
    is_long = octet_length("word") > MAX_WORD_LENGTH
    # Replace long words with a single space as a placeholder, which matches no piece in the lattice.
    lattice_text = when(is_long, " ").otherwise(valid_word)
    substrings = (
        repartition_across_cores(words, "word")
        # The aggregation sorts the edges, which is cheap if the words are already sorted.
        .sortWithinPartitions(xxhash64("word"))
        .withColumn("letters", lattice_text)
        .withColumn(
            "start", explode(sequence(lit(0), greatest(length("letters") - 2, lit(0))))
        )
        .withColumn("rest", substring("letters", col("start") + 1, max_piece_length))
        .withColumn(
            "length", explode(sequence(lit(2), greatest(length("rest"), lit(2))))
        )
        .withColumn("piece", left("rest", "length"))
    )
    # A single numeric join key is faster than a string. BETWEEN keeps the exact match out of the join key.
    join_condition = (xxhash64("piece") == xxhash64("known")) & expr(
        "piece BETWEEN known AND known"
    )
    # Keep unmatched bigrams as zero-weight edges, so that an edge ends at every character after the first.
    edges = substrings.join(pieces, join_condition, "left").filter(
        "row IS NOT NULL OR length = 2"
    )
    edges = edges.fillna(len(model.pieces), "row")
    # Pack each edge's end, start and piece index into one long, which aggregates much faster than a struct.
    start = col("start").cast("long")
    edge = (start + col("length")) * RANK_UNIT + start * START_UNIT + col("row")
    # Include the partitioning key in the grouping keys to avoid another shuffle.
    by_word = edges.groupBy(xxhash64("word"), *words.columns)
    lattices = by_word.agg(sort_array(collect_list(edge)).alias("edges")).withColumn(
        "letters", lattice_text
    )

    characters = pa.record_batch(
        {"character": list(model.characters), "id": list(model.characters.values())}
    )
    paths_to_ids = partial(
        _paths_to_ids, characters=characters, byte_ids=np.array(model.byte_ids)
    )
    proto = words.sparkSession.sparkContext.broadcast(model.proto)
    word_ids = partial(_word_ids, spell_out=paths_to_ids, proto=proto)
    ids = arrays.blockwise_udf(word_ids, "array<int>")(valid_word, "path", is_long)
    return _viterbi(lattices, model).select(*words.columns, ids.alias("ids"))


def _viterbi(lattices: DataFrame, model: PieceModel) -> DataFrame:
    """Add the best ``path`` through ``letters``, given ``edges`` sorted by end position.

    Single characters need no edges because weights are gains relative to them. A path accumulates its
    edge weights as a score followed by packed entries.

    Every merge in a BPE path is the final merge of some edge. If a word has few enough edges to assign
    each one a bit, with higher bits for higher-priority merges, its paths are added and compared as
    integer bitmasks, which preserves their ordering.
    """
    zero_weight = [] if model.is_bpe else [0]
    weights_json = json.dumps([*model.pieces["weight"].to_pylist(), zero_weight])
    path = let(
        from_json(lit(weights_json), "array<array<long>>"),
        _bpe_path if model.is_bpe else _unigram_path,
    )
    return lattices.withColumn("path", prevent_filter_pushdown(path))


def _unigram_path(weights: Column) -> Column:
    def add_piece(path: Column, edge: Column) -> Column:
        weight = _edge_weight(weights, edge)
        entries = transform(
            F.slice(weight, 2, 1), lambda entry: _shift_to_edge_start(entry, edge)
        )
        return concat(
            array(path[0] + weight[0]), F.slice(path, 2, MAX_WORD_LENGTH), entries
        )

    return _best_path(array(lit(0).cast("long")), add_piece)


def _bpe_path(weights: Column) -> Column:
    zero = lit(0).cast("long")

    def add_merges(path: Column, edge: Column) -> Column:
        merges = transform(
            _edge_weight(weights, edge), lambda entry: _shift_to_edge_start(entry, edge)
        )
        return sort_array(flatten(array(path, merges)), asc=False)

    def search_with_bitmask(merges: Column) -> Column:
        bit_values = F.slice(lit([1 << i for i in range(_PATH_BITS)]), 1, size(merges))
        best_mask = let(
            map_from_arrays(merges, bit_values),
            lambda bit_by_merge: _best_path(zero, partial(add_bits, bit_by_merge)),
        )
        selected_merges = let(
            best_mask, lambda mask: F.filter(merges, lambda _, i: getbit(mask, i) == 1)
        )
        return array_prepend(selected_merges, zero)

    def add_bits(bit_by_merge: Column, path: Column, edge: Column) -> Column:
        return aggregate(
            _edge_weight(weights, edge),
            path,
            lambda mask, entry: mask + bit_by_merge[_shift_to_edge_start(entry, edge)],
        )

    def get_last_merge(edge: Column) -> Column:
        return _shift_to_edge_start(
            try_element_at(_edge_weight(weights, edge), lit(-1)), edge
        )

    bitmask_path = let(
        sort_array(array_compact(transform("edges", get_last_merge))),
        search_with_bitmask,
    )
    return when(size("edges") <= _PATH_BITS, bitmask_path).otherwise(
        _best_path(array(zero), add_merges)
    )


def _best_path(
    empty_path: Column, extend: Callable[[Column, Column], Column]
) -> Column:
    """Return the maximum-weight path over ``edges``, using ``extend`` to append an edge to a path.

    The accumulator holds the best path for each prefix length 0, 1, 2, ... A replaced path shifts to
    longer prefixes, where it is also valid, until the edges ending there are processed.
    """

    def relax(best_paths: Column, edge: Column) -> Column:
        start = shiftright(
            edge.bitwiseAND(RANK_UNIT - START_UNIT), START_UNIT.bit_length() - 1
        )
        end = shiftright(edge, RANK_UNIT.bit_length() - 1).cast("int")
        path = greatest(
            best_paths[end - 1], get(best_paths, end), extend(best_paths[start], edge)
        )
        return array_insert(best_paths, end + 1, path)

    return aggregate("edges", array(empty_path, empty_path), relax)[length("letters")]


def _edge_weight(weights: Column, edge: Column) -> Column:
    return weights[edge.bitwiseAND(LENGTH_UNIT - 1)]


def _shift_to_edge_start(entry: Column, edge: Column) -> Column:
    """Offset a packed weight entry by the edge's start position."""
    return entry - edge.bitwiseAND(RANK_UNIT - START_UNIT)


def _word_ids(
    words: pa.Array,
    paths: pa.Array,
    is_long: pa.Array,
    spell_out: partial,
    proto: Broadcast,
) -> pa.ListArray:
    """Encode short words from their lattice paths and long words with the SentencePiece library."""
    if not is_long.true_count:
        return spell_out(words, paths)
    short_words = pc.if_else(is_long, "", words)
    long_words = words.filter(is_long)
    indices = np.arange(len(words))
    indices[np.flatnonzero(is_long)] = len(words) + np.arange(len(long_words))
    return pa.concat_arrays(
        [
            spell_out(short_words, paths),
            encode_with_sentencepiece(long_words, proto.value),
        ]
    ).take(indices)


def _paths_to_ids(
    words: pa.Array, paths: pa.Array, characters: pa.RecordBatch, byte_ids: np.ndarray
) -> pa.ListArray:
    """Return the ids of each path's outermost pieces and of the characters between them, with byte fallback."""
    data, offsets = arrays.as_bytes(words)
    is_first_byte = data >> 6 != 0b10
    char_offsets = arrays.lengths_to_offsets(is_first_byte)
    chars = arrays.from_bytes(
        data, np.append(np.flatnonzero(is_first_byte), len(data)), pa.string()
    )
    char_ids = (
        characters["id"]
        .take(pc.index_in(chars, characters["character"]))
        .fill_null(-1)
        .to_numpy()
    )

    path_lengths = arrays.list_lengths(paths)
    entries = -np.delete(
        paths.flatten().to_numpy(), arrays.lengths_to_offsets(path_lengths)[:-1]
    )
    starts = (
        np.repeat(char_offsets[offsets[:-1]], path_lengths - 1)
        + entries % RANK_UNIT // START_UNIT
    )
    longest_entries = np.zeros(len(chars), np.int64)
    positions = np.arange(len(chars))
    np.maximum.at(longest_entries, starts, entries % START_UNIT)
    lengths, piece_ids = np.divmod(longest_entries, LENGTH_UNIT)
    is_inside_piece = positions < np.append(
        0, np.maximum.accumulate(positions + lengths)[:-1]
    )

    byte_to_char = char_offsets[1:] - 1
    ids = np.where(lengths > 0, piece_ids, char_ids)[byte_to_char]
    has_id = ~is_inside_piece[byte_to_char] & (is_first_byte | (ids < 0))
    output_ids = np.where(ids < 0, byte_ids[data], ids)[has_id].astype(np.int32)
    return arrays.as_lists(output_ids, arrays.lengths_to_offsets(has_id)[offsets])


def _pretokenize(texts: pa.Array, prefix: str, separable: np.ndarray) -> pa.ListArray:
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise(prefix, texts, "")
    )
    return arrays.split_at_byte_boundaries(prefixed, separable)


def _gather_ids(
    ranks: pa.Array, rare_ids: pa.Array, head_ids: Broadcast
) -> pa.ListArray:
    arrays.release_memory()
    word_indices, n_words = unpack_ranks(ranks, len(head_ids.value))
    ids_by_word = pa.concat_arrays(
        [head_ids.value, rare_ids.flatten().cast(head_ids.value.type)]
    ).take(word_indices)
    word_offsets = arrays.lengths_to_offsets(arrays.list_lengths(ids_by_word))
    return arrays.as_lists(
        ids_by_word.flatten(), word_offsets[arrays.lengths_to_offsets(n_words)]
    )

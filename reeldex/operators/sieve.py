"""Bloom filter joins that avoid shuffling all of a large table when the key set is too big to broadcast.

A fixed-size Bloom filter is broadcast instead of the keys; each key sets one bit in each filter layer. A row
whose bit is unset in any layer cannot match a key and is not shuffled. Only the remaining candidates go
through the exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# With 64-bit words and two million keys, the false positive rate is 6% per layer and 0.04% overall.
SIEVE_WORDS = 2**19
_NUM_FILTER_LAYERS = 3


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``, joining on all columns of ``keys``."""
    return prefilter_for_join(df, keys).join(keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys``, joining on all columns of ``keys``."""
    if will_broadcast(keys):
        return df.join(keys, keys.columns, "left_anti")
    candidates, unmatched = split_by_bloom_filter(df, keys)
    return candidates.join(keys, keys.columns, "left_anti").unionByName(unmatched)


def anti_join_wide_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``anti_join``, for wide rows that mostly match. Matching rows have only their keys shuffled."""
    unmatched_keys = df.select(*keys.columns).join(keys, keys.columns, "left_anti")
    return split_by_bloom_filter(df, unmatched_keys)[0].join(
        keys, keys.columns, "left_anti"
    )


def sparse_left_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Left join two DataFrames when only a small fraction of ``left`` has a match in ``right``."""
    candidates, unmatched = split_by_bloom_filter(left, right.select(join_key))
    return candidates.join(right, join_key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def prefilter_for_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most non-matching rows before a join with ``keys``, unless the keys will be broadcast."""
    return df if will_broadcast(keys) else split_by_bloom_filter(df, keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for ``keys``. Matching is null-safe."""
    # Cast to string so that equal numbers of different widths get the same hash.
    key_hash = xxhash64(*(col(name).cast("string") for name in keys.columns))
    word_index = pmod(shiftright(key_hash, 6 * _NUM_FILTER_LAYERS), SIEVE_WORDS)
    masks = {
        f"_bits{layer}": _bit_mask(shiftright(key_hash, 6 * layer))
        for layer in range(_NUM_FILTER_LAYERS)
    }
    layer_aggs = (bit_or(mask).alias(name) for name, mask in masks.items())
    bloom_filter = broadcast(keys.groupBy(word_index.alias("_word")).agg(*layer_aggs))
    may_match = [
        word_index == col("_word"),
        *(mask.bitwiseAND(col(name)) != 0 for name, mask in masks.items()),
    ]
    return df.join(bloom_filter, may_match, "left_semi"), df.join(
        bloom_filter, may_match, "left_anti"
    )


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )


def split_possible_duplicates(
    df: DataFrame, *key_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those whose key may be duplicated and those whose key is definitely unique."""
    key_counts = df.groupBy(*key_columns).agg(count("*").alias("_rows"))
    return split_by_bloom_filter(
        df, key_counts.filter(col("_rows") > 1).select(*key_columns)
    )


def will_broadcast(keys: DataFrame) -> bool:
    """Return whether Spark would broadcast ``keys`` in a join, based on a hint or their estimated size."""
    dummy_df = keys.sparkSession.range(1).toDF("_hash")
    joined = dummy_df.join(keys, col("_hash") == xxhash64(*keys.columns), "left_semi")
    return joined._jdf.queryExecution().sparkPlan().nodeName().startswith("Broadcast")

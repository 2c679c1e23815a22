"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of bytes ``s`` is ``sum(s[i] * BASE ** (len(s) - 1 - i))`` modulo a prime (Karp and
Rabin, 1987). Since ``fp(a + b) = fp(a) * BASE ** len(b) + fp(b)``, the chunks of a large document can
be hashed by different tasks. Fingerprints only identify candidates: two texts are duplicates only if
all their chunks are equal.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reeldex.llm.arrays import Batches, as_bytes
from reeldex.llm.corpus import DOC_KEY, Corpus, id_from_key
from reeldex.llm.staging import (
    materialize,
    materialize_with_metrics,
    materialize_for_join,
)
from reeldex.workspace import repartition_across_cores

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
MERSENNE_PRIME = 2**61 - 1
HASH_BASE = 0x0123456789ABCDEF

# Powers are split into limbs small enough that a chunk's dot product is exact in double precision.
_LIMB_BITS = 21
_MAX_CHUNK_BYTES = 2 ** (53 - 8 - _LIMB_BITS)
_DUPLICATES_PER_SALT = 32
_MAX_SALT_BUCKETS = 16_384


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    ignore: str | None = WHITESPACE_PATTERN,
    chunk_bytes: int = 64 * 1024,
    modulus: int = MERSENNE_PRIME,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Mark exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every document.

    Texts are duplicates if they are identical after removing matches of the regex ``ignore``. Each
    group keeps the document whose original text has the most code points, with ties broken by the
    smallest id. The result does not depend on ``chunk_bytes`` or ``modulus``; a hash collision only
    costs an extra comparison.

    Null text is treated as empty, and null ids sort last in ties. Rows with the same id and text are
    collapsed into one row, but each counts toward ``group_size``. Other columns are preserved unless
    an output column has the same name. Empty input returns an empty result.
    """
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus <= MERSENNE_PRIME):
        raise ValueError(
            f"Chunks hold 1 to {_MAX_CHUNK_BYTES} bytes, and the modulus at most 61 bits"
        )
    corpus = Corpus(docs, id_col, text_col)
    fingerprints = materialize(
        compute_fingerprints(corpus.texts, ignore, chunk_bytes, modulus)
    )
    members = _verify_duplicate_groups(fingerprints, corpus.texts, ignore, chunk_bytes)
    group_sizes = (
        members.groupBy("keeper")
        .agg(F.sum("rows").alias("group_size"))
        .filter("group_size > 1")
    )
    duplicates = members.join(materialize_for_join(group_sizes), "keeper").select(
        *DOC_KEY, "keeper", "group_size"
    )
    marked = corpus.rows.dropDuplicates(DOC_KEY).join(
        materialize_for_join(duplicates), DOC_KEY, "left"
    )
    return corpus.restore(
        marked.withColumn("keeper", coalesce("keeper", struct(*DOC_KEY))),
        keep_id=id_from_key("keeper"),
        group_size=coalesce("group_size", lit(1)),
        kept=col("keeper") == struct(*DOC_KEY),
    )


def compute_fingerprints(
    texts: DataFrame, ignore: str | None, chunk_bytes: int, modulus: int
) -> DataFrame:
    """Return the ``fingerprint``, length (``code_points``) and row count (``rows``) for each document key."""
    with_lengths = texts.withColumn("code_points", F.length("text"))
    is_large = octet_length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        with_lengths.filter(is_large), ignore, chunk_bytes
    ).withColumn("lot", F.hash(*DOC_KEY, "index"))
    chunks = _split_into_chunks(
        with_lengths.filter(~is_large), ignore, chunk_bytes
    ).union(repartition_across_cores(large_doc_chunks, "lot").drop("lot"))
    chunk_hashes = chunks.mapInArrow(
        lambda batches: _hash_chunks(batches, chunk_bytes, modulus),
        "doc long, variant long, code_points int, index int, hash long, shift long",
    )
    combined_hash = aggregate(
        sort_array(collect_set(struct("index", "hash", "shift"))),
        lit(0).cast("long"),
        lambda acc, chunk: (
            (acc.cast("decimal(19)") * chunk["shift"] + chunk["hash"]) % modulus
        ).cast("long"),
    )
    return chunk_hashes.groupBy(*DOC_KEY, "code_points").agg(
        combined_hash.alias("fingerprint"), count_if(col("index") == 0).alias("rows")
    )


def _split_into_chunks(
    df: DataFrame, ignore: str | None, chunk_bytes: int
) -> DataFrame:
    """Normalise ``text`` and explode its bytes into ``index, chunk`` rows.

    The last chunk is never full, so texts of different lengths always differ at a shared chunk index.
    """
    normalised = regexp_replace("text", ignore, "") if ignore else col("text")
    chunk_indices = sequence(lit(0), floor(F.length("text") / chunk_bytes).cast("int"))
    chunks = transform(
        chunk_indices,
        lambda index: substring("text", index * chunk_bytes + 1, chunk_bytes),
    )
    binary_df = df.withColumn("text", normalised.cast("binary"))
    return binary_df.select("*", posexplode_outer(chunks).alias("index", "chunk")).drop(
        "text"
    )


def _hash_chunks(batches: Batches, chunk_bytes: int, modulus: int) -> Batches:
    """Replace ``chunk`` with its ``hash`` and ``shift``, the multiplier for the preceding chunks' hash."""
    powers = [1]
    for _ in range(chunk_bytes):
        powers.append(powers[-1] * HASH_BASE % modulus)
    bit_offsets = np.arange(0, MERSENNE_PRIME.bit_length(), _LIMB_BITS)
    limbs = (
        np.array(powers[::-1])[:, None] >> bit_offsets & (1 << _LIMB_BITS) - 1
    ).astype(np.float64)
    for batch in batches:
        data, offsets = as_bytes(batch["chunk"])
        limb_sums = [
            chunk @ limbs[len(limbs) - len(chunk) :]
            for chunk in np.split(data, offsets[1:-1])
        ]
        hashes = (
            np.array(limb_sums, np.int64).astype(object)
            @ (1 << bit_offsets).astype(object)
            % modulus
        )
        shifts = [powers[length] for length in np.diff(offsets)]
        hashed = batch.drop_columns("chunk").append_column(
            "hash", pa.array(hashes, pa.int64())
        )
        yield hashed.append_column("shift", pa.array(shifts, pa.int64()))


def _verify_duplicate_groups(
    pending: DataFrame, texts: DataFrame, ignore: str | None, chunk_bytes: int
) -> DataFrame:
    """Assign each document a canonical document (``keeper``) whose text is verified to be equal.

    Documents that differ from their fingerprint's canonical document are hash collisions, and are
    regrouped among themselves in the next iteration.
    """
    verified_dfs = []
    while True:
        candidates = pending.join(
            materialize_for_join(_select_canonical_candidates(pending)),
            "fingerprint",
            "left",
        )
        to_verify = candidates.filter(col("keeper").isNotNull()).select(
            *DOC_KEY, "keeper", "lanes"
        )
        mismatched = _find_mismatched_documents(
            _split_into_chunks(
                texts.join(materialize_for_join(to_verify), DOC_KEY),
                ignore,
                chunk_bytes,
            )
        )
        compared, metrics = materialize_with_metrics(
            candidates.join(mismatched, DOC_KEY, "left"), collisions=count("differs")
        )
        canonical_key = coalesce("keeper", struct(*DOC_KEY)).alias("keeper")
        verified_dfs.append(
            compared.filter(col("differs").isNull()).select(
                *DOC_KEY, "rows", canonical_key
            )
        )
        if not metrics["collisions"]:
            return reduce(DataFrame.union, verified_dfs)
        pending = compared.filter("differs").select(*pending.columns)


def _select_canonical_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return the canonical document and salt bucket count (``lanes``) for each shared fingerprint."""
    best_doc = F.min(struct(-col("code_points"), *DOC_KEY))
    groups = (
        fingerprints.groupBy("fingerprint")
        .agg(best_doc.alias("best"), count("*").alias("n"))
        .filter("n > 1")
    )
    n_salts = least(ceil(col("n") / _DUPLICATES_PER_SALT), lit(_MAX_SALT_BUCKETS))
    canonical_key = struct("best.doc", "best.variant")
    return groups.select(
        "fingerprint", canonical_key.alias("keeper"), n_salts.alias("lanes")
    )


def _find_mismatched_documents(chunks: DataFrame) -> DataFrame:
    """Return the documents with at least one chunk that differs from their canonical document's.

    The canonical chunk is replicated to every salt bucket (``lane``) and sorted first, so the
    candidates in that bucket can be compared with it in a single streaming pass.
    """
    is_candidate = col("keeper") != struct(*DOC_KEY)
    candidate_salt = array(pmod(xxhash64(*DOC_KEY), "lanes"))
    salts = when(is_candidate, candidate_salt).otherwise(
        sequence(lit(0), col("lanes") - 1)
    )
    window = Window.partitionBy("keeper", "index", "lane").orderBy(is_candidate)
    expected = first("chunk").over(window.rowsBetween(Window.unboundedPreceding, 0))
    compared = chunks.withColumn("lane", explode(salts)).withColumn(
        "differs", col("chunk") != expected
    )
    return compared.filter("differs").select(*DOC_KEY, "differs").distinct()

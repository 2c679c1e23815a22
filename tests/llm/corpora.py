"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, collect_dicts

# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = [
    "doc",
    "variant",
    "_0",
    "words",
    "ranks",
    "keeper",
    "leader",
    "lines",
    "spans",
    "id",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "a",
    "A  b",
    "É é ß İ",
    "😀  x",
    "\x00",
    "<s> ▁ <|endoftext|>",
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random space-separated words."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def corpus(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str, more: str = ""
) -> DataFrame:
    """Build a three-partition ``doc_id, text`` DataFrame with extra columns set to their own names."""
    docs = make_df(spark, rows, f"doc_id long, text string{more}").repartition(3)
    return docs.select(
        "*",
        *(lit(name).alias(name) for name in [*INTERNAL_COLUMN_NAMES, *extra_columns]),
    )


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, asserting that the extra columns are unchanged."""
    rows = collect_dicts(df)
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row[1:])))


def sample_documents(sample_dir: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict[str, Any]]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(statement)).to_pylist()


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

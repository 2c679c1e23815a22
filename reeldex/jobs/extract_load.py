"""Load a raw extract: valid rows become documents and invalid rows are quarantined."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, timestamp_micros

from reeldex.operators.extract import (
    build_extract_metrics,
    get_extract_rejects,
    build_extract_documents,
    parse_extract,
)
from reeldex.operators.ranking import latest_per_key
from reeldex.sinks.collection import Collection
from reeldex.workspace import materialize_with_metrics, save_table


@dataclass(frozen=True)
class TransformedExtract:
    """The persisted documents and rejected rows of one extract, with its transform metrics."""

    documents: DataFrame
    rejects: DataFrame
    counts: dict[str, int | None]


def transform(extract: DataFrame, output_dir: str) -> TransformedExtract:
    """Write one document per valid row, and the rejected rows, to two new tables in ``output_dir``."""
    parsed, counts = materialize_with_metrics(
        parse_extract(extract), **build_extract_metrics()
    )
    return TransformedExtract(
        documents=save_table(
            build_extract_documents(parsed), f"{output_dir}/documents"
        ),
        rejects=save_table(get_extract_rejects(parsed), f"{output_dir}/quarantine"),
        counts=counts,
    )


def load(transformed: TransformedExtract, collection_path: str) -> DataFrame:
    """Upsert the latest version of each id and return a single-row summary of the run."""
    documents = transformed.documents
    counts = transformed.counts
    collection = Collection.create(
        documents.sparkSession, collection_path, documents.schema
    )
    upserted = collection.upsert(latest_per_key(documents, ["id"], ["row_id"]))

    def metric_column(name: str) -> Column:
        return lit(counts[name]).cast("long").alias(name)

    return upserted.agg(
        *map(metric_column, ["fetched", "repeated", "bad_rows", "transformed"]),
        count("*").alias("loaded"),
        metric_column("skipped_persons"),
        timestamp_micros(metric_column("high_water_micros")).alias("high_water"),
    )

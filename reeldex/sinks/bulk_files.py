"""Export documents in the newline-delimited JSON format of a search engine's bulk endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct

from reeldex.functions.strict_json import encode_json
from reeldex.schema import COLLECTION_NAME, DOCUMENT_FIELDS

DOCUMENTS_PER_FILE = 50_000


def bulk_pairs(
    documents: DataFrame, collection_name: str = COLLECTION_NAME
) -> DataFrame:
    """Return each document's ``id`` and ``lines``: its bulk action and body, separated by a newline.

    Both lines are stored in one value so that they are never split across files or requests.
    """
    metadata = struct(lit(collection_name).alias("_index"), col("id").alias("_id"))
    action = struct(metadata.alias("index"))
    body = struct(*DOCUMENT_FIELDS)
    lines = concat_ws("\n", encode_json(action), encode_json(body))
    return documents.select("id", lines.alias("lines"))


def write_bulk_files(
    documents: DataFrame,
    output_path: str,
    collection_name: str = COLLECTION_NAME,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> None:
    """Write the documents to a new directory. Each file is a complete bulk request."""
    lines = bulk_pairs(documents, collection_name).select("lines")
    lines.write.option("maxRecordsPerFile", documents_per_file).text(output_path)

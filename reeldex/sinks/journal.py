"""A log of numbered JSON records, stored in a directory on any Hadoop file system."""

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from reeldex.workspace import resolve_hadoop_path

# Records are sharded into subdirectories so that finding the latest stays fast as the journal grows.
_RECORDS_PER_DIRECTORY = 1000


class Journal:
    """An append-only log of small records, such as commits or cycle reports.

    Appends are atomic: each record is written to a hidden temporary file and then renamed.
    Only one job may write to a journal at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, _ = resolve_hadoop_path(spark, folder)

    def last(self) -> dict[str, Any] | None:
        """Return the record with the highest sequence number, or None if the journal is empty."""
        record_paths = (
            record_path
            for subdir in self._last_first(self.folder, "[0-9]*")
            for record_path in self._last_first(subdir, "*.json")
        )
        if (latest_path := next(record_paths, None)) is None:
            return None
        with closing(self._files.open(latest_path)) as stream:
            return json.loads(stream.readAllBytes())

    def append(self, number: int, record: dict[str, Any]) -> None:
        """Write a record under an unused sequence number."""
        subdir = self._path(self.folder, f"{number // _RECORDS_PER_DIRECTORY:09d}")
        temp_path = self._path(subdir, f"_{uuid4().hex}")
        final_path = self._path(subdir, f"{number:012d}.json")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(f"{json.dumps(record)}\n".encode())
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"Another job has written record {number} of {self.folder}"
            )

    def read(self, schema: str) -> DataFrame:
        """Read all records into a DataFrame."""
        return self.spark.read.schema(schema).json(
            self.folder, recursiveFileLookup=True
        )

    def _last_first(
        self, folder: str | JavaObject, pattern: str
    ) -> Iterator[JavaObject]:
        sorted_statuses = self._files.globStatus(self._path(folder, pattern)) or []
        return (
            sorted_statuses[i].getPath() for i in reversed(range(len(sorted_statuses)))
        )

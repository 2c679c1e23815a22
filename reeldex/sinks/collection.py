"""Merge-on-read upserts by key on plain Parquet.

Each upsert writes its rows to a new folder and then commits that folder to a journal. Readers see
only committed folders, so failed writes are never visible. The cost of an upsert depends on the
batch size, not the collection size. Existing files are never overwritten.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from reeldex.operators.pruning import MAX_IN_LIST_VALUES, build_pushdown_filter
from reeldex.operators.ranking import latest_in_place, latest_per_key
from reeldex.operators.sieve import (
    will_broadcast,
    prefilter_for_join,
    split_by_bloom_filter,
    anti_join_wide_rows,
    semi_join,
)
from reeldex.sinks.journal import Journal
from reeldex.workspace import (
    PARQUET_CODEC,
    broadcast_if_small,
    resolve_hadoop_path,
    observed,
    pin,
    materialize_with_metrics,
    size_in_bytes,
)

# Sorting scatters repeated values in other columns. A larger dictionary page keeps them dictionary-encoded.
_SORTED_WRITE_OPTIONS = {"parquet.dictionary.page.size": str(16 * 1024 * 1024)}


class SchemaMismatch(ValueError):
    """Raised when input fields or types differ from the collection's schema."""


@dataclass(frozen=True)
class _Commit:
    """A full snapshot of a collection's metadata. ``folders`` maps names to row counts, oldest first."""

    schema: dict[str, Any]
    key: list[str]
    version: list[str]
    sorted_by: list[str]
    clustered: bool = False
    number: int = 0
    batches: int = 0
    step: int = -1
    folders: dict[str, int] = field(default_factory=dict)


class Collection:
    """A table with one current row per key.

    The current row has the highest values in the ``version`` columns, if any, with ties broken by
    the latest batch. When the folder count exceeds ``max_folders``, an upsert also compacts the
    small recent folders. Set it to None to compact only when ``compact`` is called.
    """

    max_folders: int | None = 16

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.journal = Journal(spark, f"{path}/commits")
        self._written: set[str] = set()
        self._out_of_use: set[str] = set()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = ("id",),
        version: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
        clustered: bool = False,
    ) -> "Collection":
        """Create the collection if it does not exist. An existing collection is never altered.

        Each file is sorted by the ``sorted_by`` columns to enable data skipping on them. If
        ``clustered``, files are partitioned by the first of these, which should have low cardinality.
        """
        collection = cls(spark, path)
        if collection.journal.last() is None:
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            initial_commit = _Commit(
                parsed_schema.jsonValue(),
                list(key),
                list(version),
                list(sorted_by),
                clustered,
            )
            collection.journal.append(initial_commit.number, asdict(initial_commit))
        return collection

    @property
    def batches(self) -> int:
        """The number of committed upserts."""
        return self._state().batches

    def has_step(self, step: int) -> bool:
        """Return whether ``step`` or a later step has been committed."""
        return step <= self._state().step

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        return self.read_with_batches().drop("batch_no")

    def read_with_batches(self) -> DataFrame:
        """Return the current rows, each with the zero-based ``batch_no`` that wrote it."""
        state = self._state()
        return self._live_rows(state, list(state.folders))

    def read_matching(self, keys: DataFrame, **projection: Column) -> DataFrame:
        """Return the current rows that match ``keys``, a DataFrame of some or all key columns.

        Unlike a join on ``read``, this filters each folder before deduplicating, so the deduplication
        cost does not grow with the collection. If given, ``projection`` replaces all columns except
        the key and version columns before any shuffle.
        """
        state = self._state()
        if not set(keys.columns) <= set(state.key):
            raise ValueError(f"{keys.columns} are not all part of the key {state.key}")
        return self._live_rows(state, list(state.folders), keys, projection).drop(
            "batch_no"
        )

    def pair_with_stored(
        self, rows: DataFrame, **projection: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize ``rows`` and return them along with the current rows that have the same keys.

        Small key sets are pushed down as an IN list and larger ones as a min/max range, which skips
        old files when keys increase over time. See ``read_matching`` for ``projection``.
        """
        key = self._state().key
        incoming, metrics = materialize_with_metrics(
            rows,
            size=size_in_bytes(*key),
            n=F.count("*"),
            low=F.min(key[0]),
            high=F.max(key[0]),
        )
        stored = self.read_matching(
            broadcast_if_small(incoming.select(*key), metrics["size"]), **projection
        )
        if metrics["n"] <= MAX_IN_LIST_VALUES:
            return incoming, stored.filter(
                build_pushdown_filter(incoming, key[0], metrics["n"])
            )
        return incoming, stored.filter(
            col(key[0]).between(metrics["low"], metrics["high"])
        )

    def missing(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the rows whose keys are not yet in the collection."""
        state = self._state()
        if state.folders:
            rows, stored = self.pair_with_stored(rows)
            rows = rows.join(stored.select(*state.key), state.key, "left_anti")
        return pin(rows)

    def hand_on(
        self, checkpoint_path: str, consumer: Callable[[DataFrame], object]
    ) -> None:
        """Call ``consumer`` with the current rows written since the checkpoint, if there are new batches.

        Delivery is at-least-once: the checkpoint advances only after ``consumer`` succeeds.
        """
        checkpoint = Journal(self.spark, checkpoint_path)
        processed_batches = (checkpoint.last() or {"batches": 0})["batches"]
        batches = self.batches
        if batches > processed_batches:
            consumer(
                self.read_with_batches()
                .filter(col("batch_no") >= processed_batches)
                .drop("batch_no")
            )
            checkpoint.append(batches, {"batches": batches})

    def history(self) -> DataFrame:
        """Return every stored row, current or superseded, with the ``batch_no`` that wrote it."""
        state = self._state()
        return self._rows(state, list(state.folders))

    def upsert(self, rows: DataFrame, step: int | None = None) -> DataFrame:
        """Insert or fully replace rows, which must be unique by key, and return them as stored.

        For idempotent writes, such as from a restarted stream, pass an increasing ``step``.
        A step that is already committed writes nothing.
        """
        state = self._state()
        if step is not None and step <= state.step:
            return self._rows(state, []).drop("batch_no")
        batch = _enforce_schema(rows, StructType.fromJson(state.schema))
        new_folders = self._write(
            state, batch.withColumn("batch_no", lit(state.batches))
        )
        state = self._commit(
            state,
            folders=state.folders | new_folders,
            batches=state.batches + 1,
            step=state.step if step is None else step,
        )
        if self.max_folders and len(state.folders) > self.max_folders:
            self._merge(state, _select_folders_to_compact(state.folders))
        return self._rows(state, list(new_folders)).drop("batch_no")

    def add(
        self, increments: DataFrame, step: int, **aggregators: Callable[[str], Column]
    ) -> None:
        """Increment the counters stored under each key, exactly once per ``step``.

        ``increments`` has one row per key. Each non-key column is summed, unless ``aggregators``
        specifies another aggregate function for it.
        """
        state = self._state()
        if step <= state.step:
            return
        if state.folders:
            counters = (name for name in increments.columns if name not in state.key)
            aggregates = [
                aggregators.get(name, F.sum)(name).alias(name) for name in counters
            ]
            increments, stored = self.pair_with_stored(increments)
            increments = (
                stored.unionByName(increments).groupBy(*state.key).agg(*aggregates)
            )
        self.upsert(increments, step)

    def compact(self) -> None:
        """Rewrite the current rows into one folder. Readers use the old folders until it is committed."""
        state = self._state()
        if len(state.folders) > 1:
            self._merge(state, list(state.folders))

    def clean_up(self) -> None:
        """Delete folders written by this instance that were already unreferenced at the previous call.

        The interval between calls is a grace period for active readers. Folders written by other
        jobs or earlier runs are never deleted.
        """
        for name in self._out_of_use:
            file_system, folder = resolve_hadoop_path(
                self.spark, f"{self.path}/data/{name}"
            )
            file_system.delete(folder, True)
        self._written -= self._out_of_use
        self._out_of_use = self._written - set(self._state().folders)

    def _merge(self, state: _Commit, folder_names: list[str]) -> None:
        merged_folders = self._write(state, self._live_rows(state, folder_names))
        retained_folders = {
            name: count
            for name, count in state.folders.items()
            if name not in folder_names
        }
        self._commit(state, folders=retained_folders | merged_folders)

    def _state(self) -> _Commit:
        record = self.journal.last()
        if record is None:
            raise FileNotFoundError(f"There is no collection at {self.path}")
        return _Commit(**record)

    def _commit(self, state: _Commit, **changes: Any) -> _Commit:
        next_state = replace(state, number=state.number + 1, **changes)
        self.journal.append(next_state.number, asdict(next_state))
        return next_state

    def _write(self, state: _Commit, rows: DataFrame) -> dict[str, int]:
        name = uuid4().hex
        self._written.add(name)
        rows, observation = observed(rows, rows=F.count("*"))
        if state.clustered:
            rows = rows.withColumn("cluster", xxhash64(state.sorted_by[0]))
            writer = rows.sortWithinPartitions(
                "cluster", *state.sorted_by[1:]
            ).write.partitionBy("cluster")
        else:
            writer = (
                rows.sortWithinPartitions(*state.sorted_by) if state.sorted_by else rows
            ).write
        options = _SORTED_WRITE_OPTIONS if state.sorted_by else {}
        writer.options(**options).parquet(
            f"{self.path}/data/{name}", compression=PARQUET_CODEC
        )
        count = observation.get["rows"]
        return {name: count} if count else {}

    def _rows(self, state: _Commit, folder_names: list[str]) -> DataFrame:
        schema = StructType.fromJson(state.schema).add(
            StructField("batch_no", IntegerType())
        )
        if not folder_names:
            null_columns = {
                column.name: lit(None).cast(column.dataType) for column in schema
            }
            return self.spark.range(0).select().withColumns(null_columns)
        paths = (f"{self.path}/data/{name}" for name in folder_names)
        return self.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=state.clustered
        )

    def _live_rows(
        self,
        state: _Commit,
        folder_names: list[str],
        lookup_keys: DataFrame | None = None,
        projection: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Return the latest row per key in the given folders, optionally restricted to ``lookup_keys``.

        The oldest (base) folder is usually by far the largest. It is only checked against the keys
        of the later (delta) folders, so little more than its key columns is shuffled.
        """

        def read_folders(folders: list[str]) -> DataFrame:
            rows = self._rows(state, folders)
            if not projection:
                return rows if lookup_keys is None else semi_join(rows, lookup_keys)
            columns = dict.fromkeys(
                [*state.key, *state.version, *projection, "batch_no"]
            )
            projected_rows = (
                prefilter_for_join(rows, lookup_keys)
                .withColumns(projection)
                .select(*columns)
            )
            # Use an inner join: Spark would push a semi-join and its shuffle below the projection.
            return projected_rows.join(lookup_keys.distinct(), lookup_keys.columns)

        base_rows = read_folders(folder_names[:1])
        if len(folder_names) <= 1:
            return base_rows
        delta_rows = read_folders(folder_names[1:])
        delta_keys = delta_rows.select(*state.key)
        if lookup_keys is not None or will_broadcast(delta_keys):
            unchanged_rows = base_rows.join(delta_keys, state.key, "left_anti")
        elif (
            2 * max(state.folders[name] for name in folder_names[1:])
            > state.folders[folder_names[0]]
        ):
            unchanged_rows = anti_join_wide_rows(base_rows, delta_keys)
        else:
            candidate_rows, unmatched_rows = split_by_bloom_filter(
                base_rows, delta_keys
            )
            unchanged_rows = anti_join_wide_rows(
                candidate_rows, delta_keys
            ).unionByName(unmatched_rows)
        if state.version:
            delta_rows = delta_rows.unionByName(semi_join(base_rows, delta_keys))
        if state.version or len(folder_names) > 2:
            deduplicate = (
                latest_in_place
                if lookup_keys is None and not state.version
                else latest_per_key
            )
            delta_rows = deduplicate(
                delta_rows, state.key, [*state.version, "batch_no"]
            )
        return delta_rows.unionByName(unchanged_rows)


def _enforce_schema(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Select columns in schema order. Raise ``SchemaMismatch`` on extra, missing or wrongly typed fields."""
    actual, expected = (
        {column.simpleString() for column in schema}
        for schema in (rows.schema, target_schema)
    )
    if actual != expected:
        raise SchemaMismatch(
            f"Undeclared fields: {sorted(actual - expected)}; missing fields: {sorted(expected - actual)}"
        )
    return rows.select(*target_schema.fieldNames())


def _select_folders_to_compact(folders: dict[str, int]) -> list[str]:
    """Select the newest folders, skipping older ones with more rows than all later folders combined."""
    names = list(folders)
    while len(names) > 2 and folders[names[0]] > sum(
        folders[name] for name in names[1:]
    ):
        names = names[1:]
    return names

"""Incremental sync: poll a source for changed films, rebuild their documents and upsert them.

The cursor is saved only after the documents are committed. A cycle that fails at any point is
retried from the previous cursor, which is safe because the upsert is idempotent.
"""

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when, zeroifnull

from reeldex.functions.times import (
    MIN_TIMESTAMP,
    cursor_from_text,
    cursor_to_text,
    from_micros,
)
from reeldex.jobs.publish import open_outcome_table, publish
from reeldex.operators.documents import (
    build_documents,
    prune_catalog_to_films,
    skipped_persons,
)
from reeldex.operators.sieve import semi_join
from reeldex.retry import Backoff
from reeldex.schema import VERSIONED_DOCUMENT_SCHEMA
from reeldex.sinks.collection import Collection
from reeldex.sinks.delivery import Delivery
from reeldex.sinks.journal import Journal
from reeldex.sources.catalog import Catalog, Source
from reeldex.workspace import observed

log = logging.getLogger(__name__)

POLL_SECONDS = 60

_CYCLE_SCHEMA = (
    "cycle int, cursor_before timestamp, cursor_after timestamp, fetched bigint, "
    "transformed bigint, loaded bigint, skipped_credits bigint, inserted bigint, "
    "replaced bigint, documents bigint"
)


@dataclass(frozen=True)
class SyncCycle:
    """State and metrics of one sync cycle. The latest record's ``cursor_after`` is the saved cursor.

    Typed rows cannot fail the transform, so ``transformed`` equals ``fetched``. ``loaded`` excludes
    documents the search service rejected. ``documents`` and ``batches`` are post-cycle collection totals.
    """

    cycle: int
    cursor_before: str | None = None
    cursor_after: str | None = None
    fetched: int = 0
    transformed: int = 0
    loaded: int = 0
    skipped_credits: int = 0
    inserted: int = 0
    replaced: int = 0
    documents: int = 0
    batches: int = 0


class Sync:
    """Keeps the collection at ``collection_path`` up to date, checkpointing to ``state_path``.

    ``lookback`` is the window before the cursor that every cycle re-reads to pick up rows committed
    late. If ``delivery`` is set, each cycle's documents are also published to a search service.
    Source connection errors are retried according to ``backoff``.
    """

    def __init__(
        self,
        spark: SparkSession,
        collection_path: str,
        state_path: str,
        lookback: timedelta = timedelta(0),
        delivery: Delivery | None = None,
        backoff: Backoff = Backoff(),
    ) -> None:
        self.collection = Collection.create(
            spark, collection_path, VERSIONED_DOCUMENT_SCHEMA, sorted_by=["id"]
        )
        self.progress = Journal(spark, f"{state_path}/cycles")
        self.lookback = lookback
        self.delivery = delivery
        self.backoff = backoff
        self.outcomes = (
            open_outcome_table(spark, f"{state_path}/deliveries") if delivery else None
        )

    @property
    def cursor(self) -> datetime | None:
        """The saved cursor, or None if it is missing or malformed, which triggers a full load."""
        return cursor_from_text(self._next_cycle().cursor_before)

    def set_cursor(self, timestamp: str | None) -> None:
        """Set the cursor to an ISO 8601 timestamp, for example when migrating from another system."""
        cursor = cursor_to_text(cursor_from_text(timestamp))
        self._record(replace(self._next_cycle(), cursor_after=cursor))

    def run_cycle(self, source: Source, reload: bool = False) -> SyncCycle:
        """Load the films changed since the saved cursor, or all films if ``reload`` is set."""
        cycle = self._next_cycle()
        cursor = None if reload else cursor_from_text(cycle.cursor_before)
        if catalog := self.backoff.call(
            lambda: self._select(source, cursor, reload), (ConnectionError,)
        ):
            cycle = self._load(catalog, cycle)
        self._record(cycle)
        return cycle

    def serve(
        self,
        sources: Iterable[Source],
        pause_seconds: float = POLL_SECONDS,
        reload: bool = False,
    ) -> int:
        """Run one cycle per source and return the number of failed cycles.

        Pass ``itertools.repeat(source)`` to poll indefinitely. A failed cycle is logged, and the next
        one retries its work. Files written by these cycles are deleted one cycle after they become
        obsolete, so storage stays bounded even if every cycle is a full reload.
        """
        failure_count = 0
        for index, source in enumerate(sources):
            if index:
                sleep(pause_seconds)
            try:
                for table in filter(None, (self.collection, self.outcomes)):
                    table.clean_up()
                    if reload:
                        table.compact()
                self.run_cycle(source, reload)
            except Exception:
                log.exception("The cycle failed and left the cursor where it was")
                failure_count += 1
        return failure_count

    def cycles(self) -> DataFrame:
        """Return the records of all completed cycles."""
        return self.progress.read(_CYCLE_SCHEMA)

    def _next_cycle(self) -> SyncCycle:
        """Build the next cycle's initial record, which is saved as is if there are no changes."""
        record = self.progress.last()
        if record is None:
            return SyncCycle(0)
        previous = SyncCycle(**record)
        cursor = previous.cursor_after
        return SyncCycle(
            previous.cycle + 1,
            cursor,
            cursor,
            documents=previous.documents,
            batches=previous.batches,
        )

    def _record(self, cycle: SyncCycle) -> None:
        self.progress.append(cycle.cycle, asdict(cycle))
        log.info("%s", cycle)

    def _select(
        self, source: Source, cursor: datetime | None, reload: bool
    ) -> Catalog | None:
        if cursor is not None:
            return prune_catalog_to_films(
                source(cursor - min(self.lookback, cursor - MIN_TIMESTAMP))
            )
        catalog = source(None)
        return catalog if reload or not catalog.film_work.isEmpty() else None

    def _load(self, catalog: Catalog, cycle: SyncCycle) -> SyncCycle:
        # The recorded document count is valid unless another job or a failed cycle has written since.
        stored_count = (
            cycle.documents
            if self.collection.batches == cycle.batches
            else self.collection.read().count()
        )
        existing_ids = self.collection.history().select("id") if stored_count else None
        documents, observation = observed(
            build_documents(catalog, skipped_persons()),
            films=count("*"),
            skipped=zeroifnull(F.sum("skipped_persons")),
            example=F.min(when(col("skipped_persons") > 0, col("id"))),
            newest=F.max(unix_micros("modified")),
        )
        batch = self.collection.upsert(documents.drop("skipped_persons"))
        film_count, skipped_count, max_modified_micros = (
            observation.get[name] for name in ("films", "skipped", "newest")
        )
        if not film_count:
            return cycle
        if skipped_count:
            message = "Skipped %d credits that lack a name or a known role, for instance of film %r"
            log.warning(message, skipped_count, observation.get["example"])
        loaded_count = (
            publish(batch, self.delivery, self.outcomes)
            if self.delivery
            else film_count
        )
        replaced_count = (
            semi_join(existing_ids, batch.select("id")).distinct().count()
            if stored_count
            else 0
        )
        cursor = max(
            from_micros(max_modified_micros),
            cursor_from_text(cycle.cursor_before) or MIN_TIMESTAMP,
        )
        return replace(
            cycle,
            cursor_after=cursor_to_text(cursor),
            fetched=film_count,
            transformed=film_count,
            loaded=loaded_count,
            skipped_credits=skipped_count,
            inserted=film_count - replaced_count,
            replaced=replaced_count,
            documents=stored_count + film_count - replaced_count,
            batches=self.collection.batches,
        )

"""Streaming jobs that keep a collection's documents up to date."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reeldex.jobs.changes import apply_edits, upsert_newer
from reeldex.jobs.intake import Intake
from reeldex.sinks.collection import Collection
from reeldex.sources.catalog import Catalog
from reeldex.sources.tables import cast_to_schema
from reeldex.streaming.runner import Progress


@dataclass(frozen=True)
class FilmChanges:
    """Upserts a document for every changed film row that is newer than the stored version.

    There is no cursor filter, so late-arriving rows are always processed. ``current_catalog`` is
    called for each batch to supply the persons, genres and links.
    """

    collection: Collection
    current_catalog: Callable[[], Catalog]

    feeds = ("film_change",)

    def start(self, changes: DataFrame, config: Progress) -> StreamingQuery:
        """Start a streaming query over ``film_change`` rows."""
        return config.run(
            changes,
            lambda batch, _: upsert_newer(
                self.collection, self.current_catalog(), batch
            ),
        )


@dataclass(frozen=True)
class CatalogEdits:
    """Rebuilds the documents affected by renames and link changes.

    The latest edit for each fact is stored with the collection, so a rename also applies to links
    from earlier and later batches, and persists across later versions of the affected films.
    """

    collection: Collection
    current_catalog: Callable[[], Catalog]

    feeds = ("catalog_edit",)

    def start(self, edits: DataFrame, config: Progress) -> StreamingQuery:
        """Start a streaming query over ``catalog_edit`` rows."""
        return config.run(
            edits,
            lambda batch, _: apply_edits(
                self.collection, self.current_catalog(), batch
            ),
        )


@dataclass(frozen=True)
class CatalogSync:
    """Applies film changes and catalog edits in a single query with a single checkpoint.

    The feeds are combined because a collection does not support concurrent writers.
    """

    collection: Collection
    current_catalog: Callable[[], Catalog]

    feeds = ("film_change", "catalog_edit")

    def start(self, stream: DataFrame, config: Progress) -> StreamingQuery:
        """Start a streaming query over the union of the ``film_change`` and ``catalog_edit`` feeds."""
        return config.run(stream, lambda batch, _: self.apply(batch))

    def apply(self, df: DataFrame) -> None:
        """Apply one micro-batch containing both feeds. This operation is idempotent."""
        catalog = self.current_catalog()
        apply_edits(
            self.collection,
            catalog,
            cast_to_schema(df.dropna(subset="edit_id"), "catalog_edit"),
        )
        upsert_newer(
            self.collection,
            catalog,
            cast_to_schema(df.dropna(subset="change_id"), "film_change"),
        )


@dataclass(frozen=True)
class Submissions:
    """Validates and loads submitted items as they arrive, dead-lettering each rejected item once."""

    intake: Intake

    feeds = ("bulk_item",)

    def start(self, items: DataFrame, config: Progress) -> StreamingQuery:
        """Start a streaming query over ``bulk_item`` rows."""
        return config.run(items, self.intake.load)

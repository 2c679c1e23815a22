"""Streaming jobs that maintain counts incrementally by retracting superseded values.

Each job has two tables: the counts, and the state used to compute the next delta. A batch commits
the counts first. If it is then interrupted and retried, the counts table skips the step it has
already committed and only the state is updated, which prevents double counting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from reeldex.functions.analyzer import Analyzer
from reeldex.jobs.facts import FactStore
from reeldex.operators.documents import get_document_genres, fill_defaults
from reeldex.operators.edits import (
    FACT_KEY,
    GENRE_EDIT_KINDS,
    apply_genre_facts,
    decided_facts,
    reached_through_genres,
)
from reeldex.operators.ranking import latest_per_key
from reeldex.operators.versions import (
    as_versions,
    filter_newer_versions,
    get_latest_versions,
)
from reeldex.schema import PROSE_FIELDS, VERSION_FIELDS
from reeldex.search.index import build_postings, build_term_dictionary
from reeldex.search.stored_index import DICTIONARY_SCHEMA
from reeldex.sinks.collection import Collection
from reeldex.sources.catalog import Catalog
from reeldex.streaming.runner import Progress
from reeldex.workspace import pin, materialize_for_join

_TEXTS_SCHEMA = (
    "id string, title string, description string, modified timestamp, change_id bigint"
)
_GENRE_COUNTS_SCHEMA = "genre string, doc_count_before bigint, doc_count bigint"

# The initial state is step 0, so micro-batch n is step n + 1.
_FIRST_STEP = 0


class LiveDictionary:
    """Maintains title and description term statistics for the latest version of each film."""

    feeds = ("film_change",)

    def __init__(self, films: DataFrame, analyzer: Analyzer, path: str) -> None:
        spark = films.sparkSession
        self.analyzer = analyzer
        self.terms = Collection.create(
            spark, f"{path}/terms", DICTIONARY_SCHEMA, ["field", "term"]
        )
        self.texts = Collection.create(spark, f"{path}/texts", _TEXTS_SCHEMA)
        if not self.texts.has_step(_FIRST_STEP):
            texts = _select_text_fields(as_versions(films))
            self.terms.add(build_term_dictionary(self._postings(texts)), _FIRST_STEP)
            self.texts.upsert(texts, _FIRST_STEP)

    def start(self, changes: DataFrame, config: Progress) -> StreamingQuery:
        """Start a streaming query over ``film_change`` rows."""
        return config.run(
            changes, lambda batch, batch_id: self.apply(batch, batch_id + 1)
        )

    def apply(self, changes: DataFrame, step: int) -> None:
        """Add term counts for newer versions and retract those of the versions they supersede."""
        versions, stored = self.texts.pair_with_stored(
            _select_text_fields(get_latest_versions(changes))
        )
        stored = pin(stored)
        updates = pin(filter_newer_versions(versions, stored))
        superseded = stored.join(updates.select("id"), "id", "left_semi")
        retractions = self._postings(superseded).withColumn("tf", -col("tf"))
        self.terms.add(
            build_term_dictionary(self._postings(updates).union(retractions)), step
        )
        self.texts.upsert(updates, step)

    def read(self) -> DataFrame:
        """Return ``df`` and ``occurrences`` for each ``field`` and ``term`` found in at least one film."""
        return self.terms.read().filter("df > 0")

    def _postings(self, texts: DataFrame) -> DataFrame:
        return build_postings(texts, self.analyzer, PROSE_FIELDS)


def _select_text_fields(versions: DataFrame) -> DataFrame:
    return fill_defaults(versions).select("id", *PROSE_FIELDS, *VERSION_FIELDS)


class LiveGenreFacet:
    """Maintains document counts per genre name as genres are linked, unlinked and renamed."""

    feeds = ("catalog_edit",)

    def __init__(self, catalog: Catalog, path: str) -> None:
        spark = catalog.film_work.sparkSession
        self.catalog = catalog
        self.counts = Collection.create(
            spark, f"{path}/counts", _GENRE_COUNTS_SCHEMA, ["genre"]
        )
        self.store = FactStore(spark, f"{path}/facts")
        initial_genres = get_document_genres(
            catalog.film_work, catalog.genre_film_work, catalog.genre
        )
        counts = initial_genres.groupBy("genre").agg(count("*").alias("doc_count"))
        self.counts.add(
            counts.withColumn("doc_count_before", col("doc_count")), _FIRST_STEP
        )

    def start(self, edits: DataFrame, config: Progress) -> StreamingQuery:
        """Start a streaming query over ``catalog_edit`` rows."""
        genre_edits = edits.filter(col("edit_kind").isin(GENRE_EDIT_KINDS))
        return config.run(
            genre_edits, lambda batch, batch_id: self.apply(batch, batch_id + 1)
        )

    def apply(self, edits: DataFrame, step: int) -> None:
        """Update the counts by comparing only the affected films before and after the edits."""
        new_facts = pin(decided_facts(edits))
        affected = reached_through_genres(
            self.store.with_every_link(self.catalog).genre_film_work, new_facts
        )
        films = materialize_for_join(
            self.catalog.film_work.select("id").join(
                affected.distinct(), "id", "left_semi"
            )
        )
        stored = self.store.about_films(films)
        merged = pin(
            latest_per_key(stored.unionByName(new_facts), FACT_KEY, ["edit_id"])
        )
        before = apply_genre_facts(self.catalog, stored)
        after = apply_genre_facts(self.catalog, merged)

        def get_signed_genres(catalog: Catalog, sign: int) -> DataFrame:
            links = catalog.genre_film_work.join(
                films.toDF("film_work_id"), "film_work_id", "left_semi"
            )
            return get_document_genres(films, links, catalog.genre).withColumn(
                "sign", lit(sign)
            )

        signed_genres = get_signed_genres(after, 1).union(get_signed_genres(before, -1))
        deltas = signed_genres.groupBy("genre").agg(F.sum("sign").alias("doc_count"))
        self.counts.add(
            deltas.withColumn("doc_count_before", lit(0).cast("long")), step
        )
        self.store.facts.upsert(new_facts, step)

    def read(self) -> DataFrame:
        """Return the initial and current document counts for each ``genre`` where either is positive."""
        return self.counts.read().filter("doc_count_before > 0 OR doc_count > 0")

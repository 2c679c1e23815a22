"""Apply changes that the film cursor would miss: late-arriving versions, renames and link edits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reeldex.functions.digests import digest
from reeldex.functions.evaluation import prevent_filter_pushdown
from reeldex.jobs.facts import FactStore
from reeldex.operators.documents import build_documents, prune_catalog_to_films
from reeldex.operators.edits import decided_facts, touched_films
from reeldex.operators.versions import filter_newer_versions, get_latest_versions
from reeldex.schema import DOCUMENT_FIELDS, PROSE_FIELDS, VERSION_FIELDS
from reeldex.sinks.collection import Collection
from reeldex.sources.catalog import Catalog


def upsert_newer(
    collection: Collection, catalog: Catalog, changes: DataFrame
) -> DataFrame:
    """Upsert and return a document for every changed film row that is newer than the stored one.

    ``catalog`` supplies the persons, genres and links, overlaid with all edits that ``apply_edits``
    has stored for this collection. Idempotent: repeating the call writes nothing.
    """
    versions, stored = collection.pair_with_stored(get_latest_versions(changes))
    pruned_catalog = prune_catalog_to_films(
        catalog.with_films(filter_newer_versions(versions, stored)), all_persons=True
    )
    if pruned_catalog is None:
        return stored.limit(0)
    return collection.upsert(
        build_documents(FactStore.of(collection).current(pruned_catalog))
    )


def apply_edits(
    collection: Collection, catalog: Catalog, edits: DataFrame
) -> DataFrame:
    """Persist edits in the collection's fact store, then upsert and return the documents they change.

    The edits also apply to all later film versions. Idempotent: repeating the call changes no document.
    """
    store = FactStore.of(collection)
    upserted_facts = store.facts.upsert(decided_facts(edits))
    return _rebuild_documents(
        collection,
        catalog,
        touched_films(store.with_every_link(catalog), upserted_facts),
        store,
    )


def refresh_affected_documents(
    collection: Collection, edited_catalog: Catalog, facts: DataFrame
) -> DataFrame:
    """Rebuild the stored documents affected by ``facts``, then upsert and return those that changed.

    ``edited_catalog`` supplies the current persons, genres and links. The facts are not persisted.
    """
    return _rebuild_documents(
        collection, edited_catalog, touched_films(edited_catalog, facts)
    )


def _rebuild_documents(
    collection: Collection,
    catalog: Catalog,
    film_ids: DataFrame,
    store: FactStore | None = None,
) -> DataFrame:
    """Rebuild documents from their stored film fields, so no film is inserted or reverted."""
    content_hash = digest(*DOCUMENT_FIELDS)
    film_fields = {name: col(name) for name in (*PROSE_FIELDS, *VERSION_FIELDS)}
    _, films = collection.pair_with_stored(
        film_ids, **film_fields, rating=col("imdb_rating"), before=content_hash
    )
    pruned_catalog = prune_catalog_to_films(catalog.with_films(films), all_persons=True)
    if pruned_catalog is None:
        return collection.history().drop("batch_no").limit(0)
    rebuilt = build_documents(
        store.current(pruned_catalog) if store else pruned_catalog, "before"
    )
    compared = rebuilt.withColumn(
        "differs", prevent_filter_pushdown(content_hash != col("before"))
    )
    return collection.upsert(compared.filter("differs").drop("before", "differs"))

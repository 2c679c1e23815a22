"""Search results: exact hit counts, pagination, custom sorting and facets."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reeldex.functions.defaults import array_or_empty
from reeldex.functions.scoring import relevance_order
from reeldex.operators.facets import FACET_SIZE, compute_facets_by_group
from reeldex.operators.ranking import SortOrder, top_n_per_group
from reeldex.operators.sieve import prefilter_for_join
from reeldex.search.requests import DEFAULT_PAGE_SIZE
from reeldex.workspace import (
    broadcast_if_small,
    materialize_with_metrics,
    materialize_for_join,
    size_in_bytes,
)

_REQUEST_COLUMNS = ["request_id", "search_key", "page_size"]
# Up to this size, Spark applies the per-group limit before the shuffle.
_MAX_SMALL_PAGE_SIZE = 1000


@dataclass(frozen=True)
class Askers:
    """A materialized request batch (``request_id, search_key, page_size, supported``) and its metrics."""

    rows: DataFrame
    largest_page: int
    largest_short_page: int
    key_bytes: int

    @classmethod
    def pin(
        cls, requests: DataFrame, **extra_metrics: Column
    ) -> tuple["Askers", dict[str, Any]]:
        """Fill in the default page size and materialize the requests, collecting metrics in the same pass."""
        rows, metrics = materialize_with_metrics(
            requests.fillna({"page_size": DEFAULT_PAGE_SIZE}),
            largest_page=greatest(F.max("page_size"), lit(1)),
            largest_short_page=greatest(
                F.max(when(~_is_large_page(), col("page_size"))), lit(1)
            ),
            key_bytes=size_in_bytes(*_REQUEST_COLUMNS),
            **extra_metrics,
        )
        sizes = (
            metrics[name]
            for name in ("largest_page", "largest_short_page", "key_bytes")
        )
        return cls(rows, *sizes), metrics

    def receive(self, results: DataFrame) -> DataFrame:
        """Join each search's results to every request with the same ``search_key``."""
        keys = broadcast_if_small(self.rows.select(*_REQUEST_COLUMNS), self.key_bytes)
        return keys.join(results, "search_key").drop("search_key")


@dataclass(frozen=True)
class Results:
    """The results of a request batch. ``hits`` has one ``search_key, id, score`` row per match."""

    askers: Askers
    hits: DataFrame

    def all_hits(self) -> DataFrame:
        """Return all hits for each request, ignoring its page size."""
        return self.askers.receive(self.hits).drop("page_size")

    def totals(self) -> DataFrame:
        """Return one row per request with ``supported``, the exact ``total_hits`` and ``max_score``."""
        request_totals = self.askers.rows.join(self._totals(), "search_key", "left")
        total_hits = zeroifnull("total_hits").alias("total_hits")
        return request_totals.select("request_id", "supported", total_hits, "max_score")

    def pages(self) -> DataFrame:
        """Return each request's top hits as ``request_id, id, rank, score, total_hits``."""
        page = self._page(self.hits, relevance_order())
        return page.select("request_id", "id", "rank", "score", "total_hits")

    def pages_sorted_by(self, documents: DataFrame, order: SortOrder) -> DataFrame:
        """Join the hits to ``documents`` and return each request's first page, ranked by ``order``."""
        page = self._page(self.hits.drop("score").join(documents, "id"), [*order, "id"])
        return page.select(
            "request_id", "id", "rank", *documents.drop("id").columns, "total_hits"
        )

    def responses(self, pages: DataFrame) -> DataFrame:
        """Return each request's totals with the ``hit_ids`` of its page in rank order."""
        ranked_ids = sort_array(collect_list(struct("rank", "id")))["id"]
        ids_by_request = pages.groupBy("request_id").agg(ranked_ids.alias("hit_ids"))
        hit_ids = array_or_empty(col("hit_ids")).alias("hit_ids")
        responses = self.totals().join(ids_by_request, "request_id", "left")
        return responses.select(
            "request_id", "supported", "total_hits", hit_ids, "max_score"
        )

    def facet(
        self, values: DataFrame, column: str, size: int = FACET_SIZE
    ) -> DataFrame:
        """Compute each request's facet over all its hits. ``values`` holds distinct ``id``/value pairs."""
        buckets = compute_facets_by_group(
            self.hits.join(values, "id"), "search_key", [column], size
        )
        buckets_with_totals = buckets.join(
            self._totals().drop("max_score"), "search_key"
        )
        return self.askers.receive(buckets_with_totals).drop("page_size")

    def _totals(self) -> DataFrame:
        return self.hits.groupBy("search_key").agg(
            count("*").alias("total_hits"), F.max("score").alias("max_score")
        )

    def _page(self, hits: DataFrame, order: SortOrder) -> DataFrame:
        batch, key = self.askers, ["search_key"]
        if batch.largest_page == batch.largest_short_page:
            top_hits = top_n_per_group(hits, key, order, batch.largest_page)
        else:
            # Only searches with a large page size need a full sort of their hits.
            large_keys = materialize_for_join(
                batch.rows.filter(_is_large_page()).select(key)
            )
            small_pages = top_n_per_group(
                hits.join(large_keys, key, "left_anti"),
                key,
                order,
                batch.largest_short_page,
            )
            large_pages = top_n_per_group(
                hits.join(large_keys, key, "left_semi"), key, order, batch.largest_page
            )
            top_hits = small_pages.union(large_pages)
        page = self.askers.receive(top_hits.join(self._totals(), "search_key"))
        return page.filter(col("rank") <= col("page_size"))


def _is_large_page() -> Column:
    return col("page_size") > _MAX_SMALL_PAGE_SIZE


def with_documents(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each hit to its full document. Pages are small, so the collection is scanned, not shuffled."""
    hits = materialize_for_join(hits)
    return hits.join(prefilter_for_join(documents, hits.select("id")), "id")


def look_up_documents(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """Left-join each ``id`` to its document and add a ``found`` flag. Unmatched IDs get null fields."""
    return ids.join(documents.withColumn("found", lit(True)), "id", "left").fillna(
        {"found": False}
    )

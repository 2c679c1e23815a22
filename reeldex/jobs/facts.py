"""Storage for edits ingested by streams, so they can be overlaid on the catalog tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeldex.operators.documents import prune_uncredited_persons
from reeldex.operators.edits import FACT_KEY, FACT_SCHEMA, apply_facts
from reeldex.operators.sieve import semi_join
from reeldex.sinks.collection import Collection
from reeldex.sources.catalog import Catalog
from reeldex.workspace import pin, materialize_for_join


class FactStore:
    """Stores the latest edit of each name and link. A batch resolves only those of its affected films."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.facts = Collection.create(
            spark, path, FACT_SCHEMA, FACT_KEY, ["edit_id"], sorted_by=FACT_KEY
        )

    @classmethod
    def of(cls, collection: Collection) -> "FactStore":
        """Open the store shared by all streams writing to a collection, so none reverts another's edits."""
        return cls(collection.spark, f"{collection.path}/facts")

    def with_every_link(self, catalog: Catalog) -> Catalog:
        """Extend the catalog with every link ever added by an edit, to find the films a rename affects."""
        added_links = self.facts.history().filter("linked")
        link_tables = {
            name: getattr(catalog, name)
            for name in ("genre_film_work", "person_film_work")
        }
        added_by_table = {
            name: added_links.filter(col("target") == name).select(
                link_tables[name].columns
            )
            for name in link_tables
        }
        return replace(
            catalog,
            **{
                name: links.union(added_by_table[name])
                for name, links in link_tables.items()
            },
        )

    def about_films(self, films: DataFrame) -> DataFrame:
        """Return the link facts for the given films, plus all genre name facts."""
        links = self.facts.read_matching(films.select(col("id").alias("film_work_id")))
        is_link = col("target").isin("genre_film_work", "person_film_work")
        return pin(
            links.filter(is_link).unionByName(
                self.facts.read().filter("target = 'genre'")
            )
        )

    def current(self, pruned_catalog: Catalog) -> Catalog:
        """Apply all relevant facts to a catalog that has been pruned to a small set of films."""
        if not self.facts.batches:
            return prune_uncredited_persons(pruned_catalog)
        facts = self.about_films(
            materialize_for_join(pruned_catalog.film_work.select("id"))
        )
        person_ids = (
            pruned_catalog.person_film_work.select("person_id")
            .union(facts.select("person_id"))
            .distinct()
        )
        person_ids = materialize_for_join(person_ids)
        name_facts = self.facts.read_matching(person_ids).filter("target = 'person'")
        persons = semi_join(pruned_catalog.person, person_ids.toDF("id"))
        return apply_facts(
            replace(pruned_catalog, person=persons),
            materialize_for_join(facts.unionByName(name_facts)),
        )

"""Tests that jobs shuffle only changed data rather than whole tables. All IDs and texts are synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from reeldex.functions.analyzer import Analyzer
from reeldex.functions.ids import packed_id, unpacked_id
from reeldex.jobs.changes import upsert_newer
from reeldex.operators.documents import (
    build_documents,
    prune_catalog_to_films,
    collect_persons_per_film,
)
from reeldex.operators.sieve import (
    split_by_bloom_filter,
    semi_join,
    sparse_left_join,
    anti_join,
)
from reeldex.operators.versions import find_discrepancies, with_upsert_outcomes
from reeldex.plans import inputs
from reeldex.search.index import SearchIndex, build_dictionary_with_doc_counts
from reeldex.search.results import with_documents
from reeldex.sinks.collection import Collection
from reeldex.sources.catalog import Catalog
from reeldex.workspace import pin
from tests.costs import measured
from tests.support import assert_same_rows, make_df, collect_dicts

FILMS, WORDS, CAST = 1000, 200, 3
POSTINGS = FILMS * WORDS


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def catalog(spark) -> Catalog:
    film_id = f"md5(hex(id % {FILMS}))"
    person_id = "'p' || id"
    words = (
        f"transform(sequence(1, {WORDS}), n -> 'w' || (4 * n + pmod(hash(id, n), 4)))"
    )
    films = spark.range(0, FILMS, 1, 2)
    credits = spark.range(0, FILMS * CAST, 1, 2)
    fields = [
        "'t' || id AS title",
        f"array_join({words}, ' ') AS description",
        "1D AS rating",
    ]
    tables = (
        films.selectExpr(
            f"{film_id} AS id", *fields, "timestamp_seconds(id) AS modified"
        ),
        make_df(spark, [("g", "Drama")], "genre"),
        films.selectExpr(f"{film_id} AS film_work_id", "'g' AS genre_id"),
        credits.selectExpr(f"{person_id} AS id", "'Ann' AS full_name"),
        credits.selectExpr(
            f"{film_id} AS film_work_id", f"{person_id} AS person_id", "'actor' AS role"
        ),
    )
    return Catalog(*map(pin, tables))


@pytest.fixture(scope="module")
def documents(catalog) -> DataFrame:
    return pin(build_documents(catalog))


def test_reload_updates_only_postings_of_changed_field(spark, documents):
    index = inputs.create_stored_index(documents, Analyzer())
    with measured(spark) as metrics:
        changes = index.update(documents.withColumn("genres", lit(["Noir"])))
    assert dict(changes.groupBy("term").count().collect()) == {
        "Drama": FILMS,
        "Noir": FILMS,
    }
    assert metrics["shuffled_rows"] < POSTINGS / 4
    assert index.update(documents).count() == 2 * FILMS


def test_storing_index_does_not_shuffle_postings(spark, documents):
    with measured(spark) as metrics:
        index = inputs.create_stored_index(documents, Analyzer())
    assert index.read().postings.filter("field = 'description'").count() == POSTINGS
    assert metrics["shuffled_rows"] < POSTINGS / 4


def with_updated_title(df: DataFrame) -> DataFrame:
    """Return a single film or document with a new title and a later ``modified`` timestamp."""
    updates = {"title": lit("new"), "modified": timestamp_seconds(lit(FILMS))}
    return pin(df.filter("title = 't7'").withColumns(updates))


def test_rebuilding_one_film_does_not_shuffle_unrelated_links_or_persons(
    spark, catalog
):
    with measured(spark) as metrics:
        (film,) = build_documents(
            prune_catalog_to_films(
                catalog.with_films(with_updated_title(catalog.film_work))
            )
        ).collect()
    assert len(film.actors) == CAST and film.genres == ["Drama"]
    assert metrics["shuffled_rows"] < FILMS / 4


def test_reindexing_one_document_does_not_shuffle_unrelated_postings(spark, documents):
    index = inputs.create_stored_index(documents, Analyzer())
    with measured(spark) as metrics:
        assert {
            row.term for row in index.update(with_updated_title(documents)).collect()
        } == {"t7", "new"}
    assert metrics["shuffled_rows"] < POSTINGS / 10


def test_stored_postings_average_under_eight_bytes(spark, documents):
    files = (
        inputs.create_stored_index(documents, Analyzer()).read().postings.inputFiles()
    )
    assert (
        spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
        < 8 * POSTINGS
    )


def test_compaction_shuffles_only_documents_with_multiple_versions(
    spark, documents, tmp_path
):
    collection = Collection.create(
        spark, str(tmp_path), documents.schema, version=["modified"]
    )
    collection.upsert(documents)
    collection.upsert(with_updated_title(documents))
    with measured(spark) as metrics:
        collection.compact()
    assert (
        collection.history().count() == FILMS
        and collection.read().filter("title = 'new'").count() == 1
    )
    assert metrics["shuffled_rows"] < FILMS / 4


def test_joins_are_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr("reeldex.operators.sieve.SIEVE_WORDS", 1)
    df = make_df(spark, zip([None, 3, *range(200)]), "id bigint")
    keys = make_df(spark, zip([None, 3, *range(0, 90, 3), 999]), "id int")
    lookup = keys.withColumn("extra", lit(1))
    assert_same_rows(
        collect_dicts(semi_join(df, keys)),
        collect_dicts(df.join(keys, "id", "left_semi")),
    )
    assert_same_rows(
        collect_dicts(anti_join(df, keys)),
        collect_dicts(df.join(keys, "id", "left_anti")),
    )
    assert_same_rows(
        collect_dicts(sparse_left_join(df, lookup, "id")),
        collect_dicts(df.join(lookup, "id", "left")),
    )


def test_bloom_filter_has_few_false_positives_with_millions_of_keys(spark):
    keys = spark.range(2_000_000)
    absent_keys = spark.range(-1_000_000, 0)
    candidates, _ = split_by_bloom_filter(keys.union(absent_keys), keys)
    counts_by_membership = dict(candidates.groupBy(col("id") >= 0).count().collect())
    assert (
        counts_by_membership[True] == 2_000_000 and counts_by_membership[False] < 1000
    )


def test_weighting_does_not_shuffle_postings_of_common_terms(
    spark, documents, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "60k"})
    index = SearchIndex.build(documents, Analyzer(), ["id", "description"])
    with measured(spark) as metrics:
        assert index.weights().filter("weight > 0").count() == POSTINGS + FILMS
    assert metrics["shuffled_rows"] < POSTINGS / 4


def test_fetching_page_does_not_shuffle_unrelated_documents(spark, documents):
    with measured(spark) as metrics:
        assert (
            with_documents(with_updated_title(documents).select("id"), documents)
            .collect()[0]
            .title
            == "t7"
        )
    assert metrics["shuffled_rows"] < FILMS / 4


def test_reconciliation_does_not_shuffle_text_columns(spark, documents):
    with measured(spark) as metrics:
        discrepancies = find_discrepancies(
            documents, with_updated_title(documents)
        ).collect()
    assert len(discrepancies) == FILMS
    assert [row.differing_fields for row in discrepancies if row.status == "stale"] == [
        ["title"]
    ]
    assert metrics["shuffled_bytes"] < 300 * FILMS


def test_sync_cycle_and_subsequent_read_shuffle_only_changed_rows(
    spark, catalog, tmp_path
):
    sync = inputs.create_sync(spark, str(tmp_path))
    sync.run_cycle(catalog.changed_since)
    with measured(spark) as metrics:
        cycle = sync.run_cycle(
            catalog.with_films(with_updated_title(catalog.film_work)).changed_since
        )
        assert (cycle.replaced, sync.collection.read().count()) == (1, FILMS)
    assert metrics["shuffled_rows"] < FILMS / 4


def test_upsert_outcomes_shuffle_only_batch_documents(spark, documents):
    with measured(spark) as metrics:
        outcomes = with_upsert_outcomes(
            documents.select("id"), documents, with_updated_title(documents)
        ).collect()
    assert [row.changed_fields for row in outcomes if row.outcome != "kept"] == [
        ["title"]
    ]
    assert metrics["shuffled_bytes"] < 100 * FILMS


def test_counting_documents_does_not_shuffle_an_id_for_every_posting(
    spark, documents, configure
):
    postings = SearchIndex.build(
        documents, Analyzer(), ["description", "actors.name"]
    ).postings
    configure({"spark.sql.shuffle.partitions": "200"})
    with measured(spark) as metrics:
        counts = {
            row.term: (row.df, row.documents)
            for row in build_dictionary_with_doc_counts(postings).collect()
        }
    assert counts["ann"] == (FILMS * CAST, FILMS)
    assert metrics["shuffled_bytes"] < 20 * POSTINGS


def test_id_packing_round_trips_and_preserves_order(spark):
    uuid = "00ff10a0-0000-4abc-8def-0123456789ab"
    ids = sorted(
        [
            uuid,
            uuid.upper(),
            f"{uuid}\n",
            uuid.replace("-", ""),
            "",
            "\0",
            "sixteen letters!",
            "ё",
        ]
    )
    packed = make_df(spark, zip([None, *ids]), "id string").withColumn(
        "packed", packed_id(col("id"))
    )
    rows = packed.withColumn("back", unpacked_id(col("packed"))).collect()
    assert all(row.back == row.id for row in rows)
    assert [row.id for row in rows if len(row.packed or "") == 16] == [uuid]
    credits = make_df(
        spark,
        [(film, person, "actor") for film in ids for person in ids],
        "person_film_work",
    )
    casts = collect_persons_per_film(
        credits, make_df(spark, zip(ids), "person")
    ).collect()
    assert {
        row.id: [person.id for person in row.persons] for row in casts
    } == dict.fromkeys(ids, ids)


def test_micro_batch_shuffles_only_its_own_films(spark, catalog, documents, tmp_path):
    collection = Collection.create(spark, str(tmp_path), documents.schema)
    collection.upsert(documents)
    with measured(spark) as metrics:
        assert (
            upsert_newer(
                collection, catalog, with_updated_title(catalog.film_work)
            ).count()
            == 1
        )
    assert metrics["shuffled_rows"] < FILMS / 4


def test_read_after_reload_shuffles_only_keys_of_replaced_documents(
    spark, documents, tmp_path
):
    collection = Collection.create(spark, str(tmp_path), documents.schema)
    collection.upsert(documents)
    collection.upsert(documents.filter("title != 't7'"))
    with measured(spark) as metrics:
        rows = collection.read_with_batches().collect()
    assert len(rows) == FILMS and [row.title for row in rows if row.batch_no == 0] == [
        "t7"
    ]
    assert metrics["shuffled_bytes"] < 200 * FILMS


def test_read_after_sync_cycle_shuffles_only_keys_of_replaced_documents(
    spark, documents, tmp_path
):
    collection = Collection.create(spark, str(tmp_path), documents.schema)
    collection.upsert(documents)
    collection.upsert(documents.filter("unix_seconds(modified) % 4 = 0"))
    with measured(spark) as metrics:
        rows = collection.read_with_batches().collect()
    expected = [(f"t{i}", int(i % 4 == 0)) for i in range(FILMS)]
    assert sorted((row.title, row.batch_no) for row in rows) == sorted(expected)
    assert metrics["shuffled_bytes"] < 100 * FILMS


def test_multi_batch_read_shuffles_only_documents_with_duplicate_keys(
    spark, documents, tmp_path
):
    collection = Collection.create(spark, str(tmp_path), documents.schema)
    collection.upsert(documents)
    for parity in range(2):
        collection.upsert(
            documents.filter(f"unix_seconds(modified) % 2 = {parity} OR title = 't8'")
        )
    with measured(spark) as metrics:
        rows = collection.read_with_batches().collect()
    expected = [(f"t{i}", 2 if i == 8 else 1 + i % 2) for i in range(FILMS)]
    assert sorted((row.title, row.batch_no) for row in rows) == sorted(expected)
    assert metrics["shuffled_bytes"] < 300 * FILMS


def test_each_id_column_is_packed_once(spark, small_dir):
    plan = (
        inputs.documents(spark, small_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("RLIKE") == 5

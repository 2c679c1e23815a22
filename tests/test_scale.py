"""Tests for large-scale behaviour, triggered on small data by lowering thresholds."""

import random
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, md5, spark_partition_id, when

from reeldex import workspace
from reeldex.functions.analyzer import Analyzer
from reeldex.operators.documents import (
    build_documents,
    prune_catalog_to_films,
    collect_persons_per_film,
)
from reeldex.operators.ranking import (
    top_n_per_group,
    with_row_number,
    with_preceding_max,
    with_preceding_sum,
)
from reeldex.operators.sketches import (
    estimate_frequent_terms,
    estimate_people_per_genre,
)
from reeldex.plans import inputs, single_search
from reeldex.search import requests
from reeldex.search.index import LARGE_CAST, SearchIndex, build_postings
from reeldex.search.matching import look_up_terms, term_weights
from reeldex.sinks.collection import Collection
from reeldex.sources.catalog import read_catalog
from reeldex.workspace import pin, materialize_for_join
from tests.support import assert_same_rows, at, make_df, collect_dicts

NO_ADAPTIVE_BROADCAST = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(configure):
    """Simulate large data: disable auto-broadcast and partition coalescing, and lower the skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def make_skewed_df(spark, key_col: str) -> DataFrame:
    """Return 30,000 rows with a unique ``id``, a third of which share one value in ``key_col``."""
    value = when(col("id") % 3 == 0, "hot").otherwise(
        format_string("v%d", col("id") % 1000)
    )
    return (
        spark.range(0, 30_000, 1, 8)
        .select(md5(col("id").cast("string")), value)
        .toDF("id", key_col)
    )


def test_skewed_person_id_triggers_skew_join(spark, as_if_large):
    credits = make_skewed_df(spark, "person_id").selectExpr(
        "id AS film_work_id", "person_id", "'' AS role"
    )
    persons = pin(
        credits.select("person_id", "person_id").toDF("id", "full_name").distinct()
    )
    assert "SortMergeJoin(skew=true)" in executed_plan(
        collect_persons_per_film(credits, persons)
    )


def test_skewed_term_triggers_skew_join(spark, as_if_large):
    index = SearchIndex.build(make_skewed_df(spark, "title"), Analyzer(), ["title"])
    assert "SortMergeJoin(skew=true)" in executed_plan(index.weights())


def test_join_side_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000", **NO_ADAPTIVE_BROADCAST})
    large_df = spark.range(100_000)
    plans = [
        executed_plan(
            large_df.join(materialize_for_join(large_df.filter(f"id < {n}")), "id")
        )
        for n in (10, 100)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_top_n_limits_before_shuffle_or_falls_back_to_range_partitioning(
    spark, as_if_large, configure
):
    df = make_skewed_df(spark, "group")
    window_ranked = top_n_per_group(df, ["group"], ["id"], 25)
    assert "25, Partial" in executed_plan(window_ranked)
    expected = sorted(window_ranked.collect())
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    range_ranked = top_n_per_group(df, ["group"], ["id"], 25)
    assert "Window" not in executed_plan(range_ranked)
    assert sorted(range_ranked.collect()) == expected


def test_row_numbers_and_running_aggregates_span_range_partitions(spark, as_if_large):
    rng = random.Random(4)
    values = [None] * 150 + [
        rng.choice([None, rng.randrange(-500, i)]) for i in range(850)
    ]
    df = make_df(spark, enumerate(values), "place int, value bigint").repartition(5)

    def collect_ordered_values(result: DataFrame) -> list:
        assert "SinglePartition" not in executed_plan(result)
        return [row[-1] for row in sorted(result.collect())]

    def null_safe_max(a, b):
        return max((value for value in (a, b) if value is not None), default=None)

    lagged = [None, *values[:-1]]
    assert collect_ordered_values(with_row_number(df, ["place"])) == list(
        range(1, 1001)
    )
    assert collect_ordered_values(
        with_preceding_max(df, ["place"], "value", "top")
    ) == list(accumulate(lagged, null_safe_max))
    sums = accumulate(value or 0 for value in lagged)
    assert collect_ordered_values(
        with_preceding_sum(df, ["place"], "value", "sum")
    ) == list(sums)


def test_incremental_run_does_not_shuffle_persons(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k", **NO_ADAPTIVE_BROADCAST})
    changed = prune_catalog_to_films(
        read_catalog(spark, sample_dir).changed_since(at("2024-06-30T12:00:00"))
    )
    plan = executed_plan(build_documents(changed))
    assert (
        "BroadcastHashJoin [person_id" in plan
        and "hashpartitioning(person_id" not in plan
    )


def test_lookup_filters_collection_before_shuffle(spark, tmp_path, configure):
    collection = Collection.create(spark, str(tmp_path), "id bigint")
    for _ in range(3):
        collection.upsert(spark.range(100))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100", **NO_ADAPTIVE_BROADCAST})
    _, stored = collection.pair_with_stored(spark.range(5, 8))
    above_each_scan = executed_plan(stored).split("FileScan")[:-1]
    assert all(
        part.rfind("LeftSemi") > part.rfind("Exchange hashpartitioning")
        for part in above_each_scan
    )
    assert above_each_scan and sorted(stored.collect()) == [(5,), (6,), (7,)]


def test_indexing_descriptions_reads_only_the_film_table(spark, small_dir):
    plan = executed_plan(
        build_postings(inputs.documents(spark, small_dir), Analyzer(), ["description"])
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<id:string,description:string,modified:timestamp>" in plan


def test_indexing_typical_films_tokenizes_once_without_shuffle_or_python_udf(
    spark, small_dir
):
    plan = executed_plan(
        build_postings(pin(inputs.documents(spark, small_dir)), Analyzer())
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_exploded_postings_do_not_retain_term_array(spark):
    texts = [
        ("a", "x y x"),
        ("b", "x x"),
        ("c", "y x"),
        ("d", "x"),
        ("e", ""),
        ("f", None),
    ]
    postings = build_postings(
        pin(spark.createDataFrame(texts, ["id", "title"])), Analyzer(), ["title"]
    )
    actual = sorted(
        f"{row.id} {row.term} {row.tf}/{row.dl}" for row in postings.collect()
    )
    assert actual == ["a x 2/3", "a y 1/3", "b x 2/2", "c x 1/2", "c y 1/2", "d x 1/1"]
    node = postings._jdf.queryExecution().sparkPlan()
    while node.nodeName() != "Generate":
        node = node.child()
    assert "array" not in node.schema().simpleString()


def test_large_cast_is_indexed_across_multiple_tasks(spark, as_if_large):
    actors = f"transform(sequence(0, {LARGE_CAST}), n -> named_struct('id', hex(n), 'name', 'Ann ' || n))"
    film = spark.range(1).selectExpr(
        "'f' AS id", f"{actors} AS actors", "actors.name AS actors_names"
    )
    postings = build_postings(pin(film), Analyzer(), ["actors_names", "actors.name"])
    rows = postings.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows}) >= 4
    name_stats = [
        (row.tf, row.dl)
        for row in rows
        if (row.field, row.term) == ("actors_names", "ann")
    ]
    assert name_stats == [(LARGE_CAST + 1, 2 * LARGE_CAST + 2)]


def test_large_cast_filter_does_not_recompute_cast_arrays(spark, small_dir):
    postings = build_postings(
        inputs.documents(spark, small_dir), Analyzer(), ["title", "actors_names"]
    )
    plan = postings._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "- Filter " in line]
    assert filters and not any(
        "lambdafunction" in line or "overlay" in line for line in filters
    )


def test_postings_do_not_depend_on_large_cast_threshold(spark, odd_dir, monkeypatch):
    documents = inputs.documents(spark, odd_dir).withColumn(
        "writers_names", col("actors_names")
    )
    expected = collect_dicts(build_postings(documents, Analyzer()))
    monkeypatch.setattr("reeldex.search.index.LARGE_CAST", 0)
    assert_same_rows(collect_dicts(build_postings(documents, Analyzer())), expected)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and sum the ``numOutputRows`` metric of its file scans."""
    df.collect()

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.plan() if "Stage" in node_type else node.executedPlan()
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def test_fuzzy_search_on_stored_index_does_not_recompute_term_keys(
    spark, small_dir, monkeypatch
):
    index = inputs.create_stored_index(
        inputs.documents(spark, small_dir), Analyzer()
    ).read()
    monkeypatch.delattr("reeldex.search.fuzzy.indexed_term_keys")
    requests_df = requests.request_table(
        spark, [requests.fuzzy(["description"], "camp")]
    )
    assert {
        row.term
        for row in term_weights(index, requests_df, "request_id", True).collect()
    } == {"camp", "cmap"}


def test_id_lookup_pushes_down_filter_and_prunes_columns(
    spark, small_dir, monkeypatch, capsys
):
    stored = inputs.create_loaded_sync(spark, small_dir).collection.read()
    monkeypatch.setattr("reeldex.search.matching.pin", lambda df: df)
    requests_df = requests.request_table(spark, [requests.term("id", "f2")])
    look_up_terms(stored, requests_df).hits.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(id,f2)" in plan
        and plan.count("ReadSchema") == plan.count("struct<id:string>") == 1
    )


def test_match_all_scans_once_without_shuffle(spark, small_dir):
    plan = executed_plan(single_search.match_all(spark, small_dir))
    assert plan.count("Scan") == 1 and "Exchange" not in plan


def test_sketches_stay_within_error_bounds_beyond_capacity(spark, as_if_large):
    numbers = spark.range(0, 1_000_000, 1, 8)
    term = when(col("id") % 1000 == 0, "enough").when(col("id") % 2100 == 1, "too few")
    (frequent,) = estimate_frequent_terms(
        numbers.select(term.otherwise(F.hex("id")).alias("term"))
    ).collect()
    assert frequent.term == "enough" and frequent.occurrences == pytest.approx(
        1000, abs=500
    )

    credits = numbers.selectExpr(
        "id % 500 AS id", "hex(id) AS person_id", "'actor' AS role"
    )
    (estimate,) = estimate_people_per_genre(
        spark.range(500).withColumn("genre", lit("Drama")), credits
    ).collect()
    assert estimate.documents == 500 and estimate.people == pytest.approx(
        1_000_000, rel=0.03
    )


def test_cluster_requires_configured_checkpoint_dir():
    def make_session(conf: dict) -> Mock:
        return Mock(
            sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf=conf
        )

    assert (
        workspace.get_checkpoint_dir(
            make_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_session({}))


def test_pin_writes_to_checkpoint_dir_without_caching_on_executors(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    checkpointed = pin(spark.range(0, 10, 1, 3))
    assert len(set(checkpoint_dir.glob("*/rdd-*/part-*")) - files_before) == 3
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert checkpointed.count() == 10

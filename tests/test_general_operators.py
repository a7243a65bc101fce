"""Tests that skew-resistant operators match their plain Spark equivalents and distribute hot keys."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators import graphs, traffic
from pinglake.operators.heatmaps import heatmap, find_hotspots
from pinglake.operators.ordered import scan
from pinglake.operators.skew import (
    SALT,
    Measure,
    aggregate,
    lookup_join,
    salt_hot_keys,
    spread,
)
from pinglake.queries.catalog import discover_queries, load_duckdb_sql
from pinglake.session import settings
from pinglake.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame with key 0 in a third of the rows and a null key in about a tenth."""
    return spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 5000 END AS key",
        "nullif(id % 1009, 4) AS value",
    )


def largest_group_fraction(df: DataFrame, *group_cols) -> float:
    return (
        df.groupBy(*group_cols).count().selectExpr("max(count) / sum(count)").first()[0]
    )


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_salted_aggregate_matches_plain_group_by(skewed, buckets):
    agg_funcs = ("count", "sum", "avg", "min", "max")
    result = aggregate(
        skewed,
        ["key"],
        {f"the_{func}": Measure(func, "value") for func in agg_funcs},
        buckets,
    )
    assert_same_rows(
        result,
        skewed.groupBy("key").agg(*(F.expr(f"{func}(value)") for func in agg_funcs)),
    )


def test_spread_distributes_hot_key_across_partitions(skewed):
    result = spread(skewed, ["key"], partitions=16)
    assert_same_rows(result, skewed)
    assert largest_group_fraction(result, F.spark_partition_id()) < 0.12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcast, how):
    dim_df = spark.range(6000).selectExpr("int(id % 3000) AS key", "id AS detail")
    assert_same_rows(
        lookup_join(skewed, dim_df, ["key"], how), skewed.join(dim_df, "key", how)
    )


def test_only_hot_keys_are_salted(spark, skewed):
    fact_df, dim_df = salt_hot_keys(skewed, spark.range(5000).toDF("key"), ["key"])
    assert largest_group_fraction(fact_df, "key", SALT) < 0.05
    assert 5000 < dim_df.count() < 5100


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 60_000, numPartitions=64).selectExpr("0L AS key")
    assert (
        largest_group_fraction(
            salt_hot_keys(duplicates_df, spark.range(1).toDF("key"), ["key"])[0], SALT
        )
        < 0.2
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_time_bucketed_scan_matches_plain_window(spark, backwards):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3, 2) AS key",
        "timestamp_seconds(xxhash64(id) % 400 * 900) AS at",
        "id",
        "IF(id % 41 = 0, id, NULL) AS mark",
    )
    measures = {
        "nearest": {"a": "mark"},
        "running": {"b": "mark"},
        "overall": {"c": "mark"},
    }
    order_by = "at DESC, id DESC" if backwards else "at, id"
    preceding_window = f"OVER (PARTITION BY key ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = df.selectExpr(
        "*",
        f"last(mark, true) {preceding_window}",
        f"sum(mark) {preceding_window}",
        "sum(mark) OVER (PARTITION BY key)",
    )
    assert_same_rows(
        scan(df, ["key"], ["at", "id"], backwards=backwards, **measures), expected
    )


@pytest.mark.parametrize(
    "name", ["device_trips", "peak_day_volume", "tamper_sequences"]
)
def test_narrow_time_buckets_at_high_parallelism_preserve_results(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr("pinglake.operators.ordered.task_count", lambda _: 20_000)
    assert_matches_sql(
        discover_queries()[name](spark, awkward_tables), name, awkward_tables
    )


def test_connected_components_handles_long_shuffled_chains(spark):
    nodes = Random(1).sample(range(-200, 200), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [pair for chain in chains for pair in pairwise(chain)] + [
        (nodes[0], nodes[0]),
        (nodes[9], nodes[0]),
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        graphs.connected_components(spark.createDataFrame(edges, "src LONG, dst LONG")),
        expected,
    )


def test_hotspots_span_multiple_tiles(spark, medium_tables):
    result = find_hotspots(read_table(spark, medium_tables, "pings"), tile_size=3)
    assert_matches_sql(result, "hotspot_clusters", medium_tables)


def test_find_roots_handles_deep_chains(spark):
    edges_df = spark.range(400).selectExpr(
        "id AS node", "IF(id % 200 = 0, NULL, id - 1) AS parent"
    )
    assert_same_rows(
        graphs.find_roots(edges_df), [(n, n - n % 200, n % 200 + 1) for n in range(400)]
    )


def test_find_nearest_targets_breaks_ties_and_ignores_cycles(spark):
    edges = [
        edge.split(">") for edge in "a>T2 a>T1 b>a b>c c>b d>c d>T2 T1>d x>y".split()
    ]
    result = graphs.find_nearest_targets(
        spark.createDataFrame(edges, "src STRING, dst STRING"),
        spark.createDataFrame([("T1",), ("T2",)], "node STRING"),
    )
    assert_same_rows(
        result, [("a", 1, "T1"), ("b", 2, "T1"), ("c", 3, "T1"), ("d", 1, "T2")]
    )


def test_skewed_half_hour_window_is_distributed_across_tasks(
    spark, small_tables, monkeypatch
):
    skewed_df = spark.range(40_000).selectExpr(
        "'hot' AS intersection_id",
        "timestamp_micros(id * 45000) AS event_ts",
        "IF(id % 400 = 7, 'hazard', NULL) AS incident_type",
        "double(id % 90) AS speed_kmh",
    )
    skewed_df = (
        read_table(spark, small_tables, "pings")
        .limit(0)
        .unionByName(skewed_df, allowMissingColumns=True)
    )
    sums_at_probes = traffic._sums_at_probes
    captured = []
    monkeypatch.setattr(
        traffic,
        "_sums_at_probes",
        lambda *args: captured.append(sums_at_probes(*args)) or captured[0],
    )
    expected = run_sql(
        load_duckdb_sql("incident_traffic_impact"),
        small_tables,
        pings=skewed_df.toArrow(),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(traffic.summarize_traffic_around_reports(skewed_df), expected)
        rows_per_task = [
            row[1]
            for row in captured[0].groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(rows_per_task) < 0.3 * sum(rows_per_task)


def test_skip_null_coords_excludes_nulls_from_centroid(spark):
    rows = [("a", 2.0, None), ("a", None, None)]
    pings_df = spark.createDataFrame(
        rows, "intersection_id STRING, lat DOUBLE, lon DOUBLE"
    )
    assert_same_rows(heatmap(pings_df), [("a", 2, 1.0, None)])
    assert_same_rows(heatmap(pings_df, skip_null_coords=True), [("a", 2, 2.0, None)])


@pytest.mark.parametrize(
    "name", ["ping_json_scan", "policy_drift", "ping_quality_check"]
)
def test_ansi_mode_does_not_affect_results(spark, awkward_tables, name):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        non_ansi_result = discover_queries()[name](spark, awkward_tables).toArrow()
    assert_same_rows(non_ansi_result, discover_queries()[name](spark, awkward_tables))

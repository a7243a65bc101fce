"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from pinglake.operators import validation
from pinglake.queries.catalog import discover_queries
from pinglake.session import settings
from pinglake.workspace import materialize

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("gps_anonymize", 0),
        ("manifest_scan", 0),
        ("salted_partials", 1),
        ("skew_safe_aggregate", 1),
        ("security_alerts", 1),
        ("approx_hot_keys", 1),
        ("skew_join", 2),
        ("weather_enrichment", 2),
        ("grid_heatmap", 2),
        ("hex_cell_heatmap", 2),
        ("device_trips", 3),
        ("peak_day_volume", 3),
        ("incident_traffic_impact", 8),
    ],
)
def test_plan_is_jvm_only_with_expected_shuffle_count(
    plan_of, no_broadcast, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("hashpartitioning") == shuffles
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|Broadcast|SinglePartition", plan
    )


def test_small_dimension_table_is_broadcast(plan_of):
    plan = plan_of("skew_join")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_join_with_small_rule_table_does_not_shuffle_access_log(plan_of):
    plan = plan_of("access_violations")
    assert plan.count("hashpartitioning") == 1 and not re.search(
        "Python|InArrow|InPandas|NestedLoop|Cartesian", plan
    )


@pytest.mark.parametrize(
    "name", ["ingest_alerts", "record_count_reconcile", "checksum_route"]
)
def test_archive_bytes_are_scanned_once_and_never_shuffled(
    spark, plan_of, no_broadcast, monkeypatch, name
):
    materialized_dfs = []
    monkeypatch.setattr(
        validation,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert not re.search(r"\bcontent\b", plan_of(name))
    [scan_plan] = (
        df._jdf.queryExecution().executedPlan().toString() for df in materialized_dfs
    )
    assert scan_plan.count("FileScan") == 1 and "Exchange" not in scan_plan


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<event_ts:timestamp,intersection_id:string>" in plan_of(
        "peak_day_volume"
    )
    assert "content" not in plan_of("manifest_pairing")
    assert re.search(
        r"PushedFilters: .*EqualTo\(action,kms:PutKeyPolicy\)",
        plan_of("security_alerts"),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(lat,41.0\)", plan_of("bounding_box_read")
    )


@pytest.mark.parametrize("name", ["top_intersections", "balanced_ping_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))

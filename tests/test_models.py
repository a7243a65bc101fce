"""Model tests: accuracy on a holdout day, no holdout data leakage, and valid output on degenerate input."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pinglake.models.anomalies import score_sessions
from pinglake.models.forecast import forecast_volume
from pinglake.models.incidents import score_incidents
from pinglake.models.zones import cluster_into_zones
from pinglake.queries import models
from pinglake.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows, run_sql

HOLDOUT_FILTER = "event_ts >= TIMESTAMP '2026-03-04 00:00:00Z'"


def weighted_mean(sites: list[tuple]) -> tuple[float, float]:
    total_weight = sum(weight for weight, _ in sites)
    return tuple(
        sum(weight * point[axis] for weight, point in sites) / total_weight
        for axis in (0, 1)
    )


def cost(sites: list[tuple], centroid: tuple[float, float]) -> float:
    return sum(weight * math.dist(point, centroid) ** 2 for weight, point in sites)


def area_under_curve(predictions: list[tuple[float, bool]]) -> float:
    negatives = sorted(score for score, label in predictions if not label)
    concordant_counts = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for score, label in predictions
        if label
    ]
    return sum(concordant_counts) / len(concordant_counts) / len(negatives)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_zones_converge_and_are_no_worse_than_longitude_bands(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT intersection_id, count(*), i.lat, i.lon FROM intersections i JOIN pings USING (intersection_id)
             WHERE abs(i.lat) <= 90 AND abs(i.lon) <= 180 GROUP BY ALL ORDER BY i.lon, intersection_id"""
    sites = {
        site_id: (weight, (lat, lon))
        for site_id, weight, lat, lon in collect_rows(run_sql(sql, data_dir))
    }
    result = collect_rows(models.ping_zones(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (site_id, site[0]) for site_id, site in sites.items()
    )

    zones = defaultdict(list)
    longitude_bands = defaultdict(list)
    for site_id, _, _, *centroid in result:
        zones[tuple(centroid)].append(sites[site_id])
    for index, site in enumerate(sites.values()):
        longitude_bands[12 * index // len(sites)].append(site)
    assert len(zones) == min(12, len({point for _, point in sites.values()}))
    assert sorted(zone_id for zone_id, *_ in {row[2:] for row in result}) == list(
        range(len(zones))
    )
    for centroid, members in zones.items():
        assert math.dist(centroid, weighted_mean(members)) <= 0.01
        assert all(
            math.dist(p, centroid) <= math.dist(p, other) + 1e-12
            for _, p in members
            for other in zones
        )
    model_cost = sum(cost(members, centroid) for centroid, members in zones.items())
    assert (
        model_cost
        <= sum(
            cost(members, weighted_mean(members))
            for members in longitude_bands.values()
        )
        + 1e-12
    )


def test_clustering_returns_no_zones_for_empty_input(spark, small_tables):
    pings_df, intersections_df = (
        read_table(spark, small_tables, name) for name in ("pings", "intersections")
    )
    assert cluster_into_zones(pings_df.limit(0), intersections_df).isEmpty()


def test_forecast_reports_actual_and_baseline_counts(spark, data_dir):
    expected = run_sql(
        """SELECT region, h, count(*) FILTER (hour(event_ts) = h AND event_ts::DATE = '2026-03-04'),
                  count(*) FILTER (hour(event_ts) = h AND event_ts::DATE IN ('2026-03-02', '2026-03-03')) / 2
           FROM (SELECT *, unnest(range(24)) AS h FROM pings WHERE region != '') GROUP BY ALL
           HAVING bool_or(event_ts::DATE IN ('2026-03-02', '2026-03-03'))""",
        data_dir,
    )
    forecast = collect_rows(models.volume_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in forecast], expected)
    assert all(0 <= row[4] < math.inf for row in forecast)


def test_forecast_beats_baseline_without_holdout_leakage(spark, medium_tables):
    forecast = collect_rows(models.volume_forecast(spark, medium_tables))
    assert sum(abs(row[4] - row[2]) for row in forecast) < sum(
        abs(row[3] - row[2]) for row in forecast
    )
    no_holdout_df = forecast_volume(
        read_table(spark, medium_tables, "pings").filter(f"NOT {HOLDOUT_FILTER}"),
        models.HELD_OUT_DAY,
    )
    assert_same_rows(
        no_holdout_df.select("region", "event_hour", "predicted_count"),
        [(*row[:2], row[4]) for row in forecast],
    )


def test_incident_model_meets_auc_threshold_without_label_leakage(spark, medium_tables):
    scored = collect_rows(models.incident_detection_model(spark, medium_tables))
    assert area_under_curve([(score, label) for *_, label, score in scored]) >= 0.85

    pings_df, intersections_df = (
        read_table(spark, medium_tables, name) for name in ("pings", "intersections")
    )
    masked_df = pings_df.withColumn(
        "incident_type", F.expr(f"IF({HOLDOUT_FILTER}, NULL, incident_type)")
    ).drop("note")
    masked_scores_df = score_incidents(masked_df, intersections_df, models.HELD_OUT_DAY)
    assert_same_rows(
        masked_scores_df.drop("has_incident"), [(*row[:3], row[4]) for row in scored]
    )


def test_every_intersection_hour_is_scored_with_degenerate_training_data(
    spark, awkward_tables
):
    sql = f"""SELECT intersection_id, date_trunc('hour', event_ts), count(*), count(incident_type) > 0
              FROM pings SEMI JOIN intersections USING (intersection_id) WHERE event_ts::DATE = '{models.HELD_OUT_DAY}'
              GROUP BY ALL"""
    scored = collect_rows(models.incident_detection_model(spark, awkward_tables))
    assert_same_rows([row[:4] for row in scored], run_sql(sql, awkward_tables))
    assert all(0 <= row[4] <= 1 for row in scored)

    pings_df, intersections_df = (
        read_table(spark, awkward_tables, name) for name in ("pings", "intersections")
    )
    untrained_scores_df = score_incidents(
        pings_df.filter(HOLDOUT_FILTER), intersections_df, models.HELD_OUT_DAY
    )
    assert [row.score for row in untrained_scores_df.collect()] == [0] * len(scored)


def test_compromised_session_ranks_first_despite_high_call_volume(spark):
    # Synthetic log: 40 nightly jobs from one subnet, plus one session making most of the calls from an external IP at noon.
    log_df = spark.range(2000).selectExpr(
        "id AS event_id",
        "timestamp_seconds(IF(id < 400, 3600, 43200) + id) AS ts",
        "concat('arn:demo:sts::a:assumed-role/Loader/', IF(id < 400, string(id % 40), 'stolen')) AS principal_arn",
        "IF(id < 400 AND id % 3 > 0, 's3:PutObject', 'kms:Decrypt') AS action",
        "IF(id < 400, concat('10.0.0.', id % 9), '203.0.113.7') AS source_ip",
    )
    ranking = sorted(score_sessions(log_df.union(log_df)).collect())
    assert [row.place for row in ranking] == list(range(1, 42))
    assert (
        ranking[0].principal_arn.endswith("/stolen") and ranking[0].call_count == 1600
    )
    assert min(ranking[0].hour_score, ranking[0].address_score) > 5 > ranking[1].score


def test_detects_anomalous_call_in_high_volume_session(spark, medium_tables):
    log_df = read_table(spark, medium_tables, "access_log")
    busiest_arn = log_df.agg(F.mode("principal_arn")).first()[0]
    outlier_id = (
        log_df.filter(F.col("principal_arn") == busiest_arn)
        .agg(F.min("event_id"))
        .first()[0]
    )
    # Assign a synthetic external IP to one of the session's calls.
    anomalous_df = log_df.withColumn(
        "source_ip", F.expr(f"IF(event_id = {outlier_id}, '192.0.2.1', source_ip)")
    )
    assert (
        score_sessions(anomalous_df)
        .filter(F.col("principal_arn") == busiest_arn)
        .agg(F.min("place"))
        .first()[0]
        <= 10
    )


def test_each_session_day_has_unique_rank_ordered_by_score(spark, awkward_tables):
    sql = """SELECT principal_arn, ts::DATE, count(DISTINCT event_id) FROM access_log
             WHERE principal_arn LIKE '%:assumed-role/%' GROUP BY ALL"""
    ranking = sorted(models.access_anomaly_scores(spark, awkward_tables).collect())
    assert_same_rows(
        [(r.principal_arn, r.session_date, r.call_count) for r in ranking],
        run_sql(sql, awkward_tables),
    )
    assert [row.place for row in ranking] == list(range(1, len(ranking) + 1))
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )

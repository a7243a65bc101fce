"""Test sketches, sampling and salting, whose results may vary but must stay within stated bounds."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from pinglake.operators.heatmaps import heatmap_partials, merge_partials
from pinglake.operators.sketches import (
    stratified_sample,
    estimate_distinct_devices,
    build_device_sketches,
    find_frequent_intersections,
)
from pinglake.queries import skew
from pinglake.sources.tables import ROW_HASH_EXPR
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_salting_distributes_identical_rows_evenly(spark, tmp_path):
    skewed_df = spark.range(6400, numPartitions=1).selectExpr(
        "'JX' AS intersection_id", "1D AS lat", "2D AS lon"
    )
    skewed_df.write.parquet(str(tmp_path / "flood"))
    partials = heatmap_partials(
        spark.read.parquet(str(tmp_path / "flood")), ROW_HASH_EXPR
    )
    sizes = [row.partial_pings for row in partials.collect()]
    assert len(sizes) == 64
    assert max(sizes) <= 200


def test_device_estimates_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_counts = run_sql(
        """SELECT ['region_day', 'region', 'day', 'all'][grouping(area, day) + 1], area, day, count(DISTINCT device_id)
           FROM (SELECT nullif(region, '') AS area, event_ts::DATE AS day, device_id FROM pings)
           WHERE device_id IS NOT NULL AND day IS NOT NULL GROUP BY CUBE (area, day)""",
        data_dir,
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(skew.approx_distinct_devices(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in collect_rows(exact_counts)}, rel=0.05, abs=2
    )


def test_high_cardinality_device_sketches_stay_small_and_ignore_duplicates(spark):
    pings = spark.range(200_000).selectExpr(
        "id AS device_id", "timestamp_seconds(id) AS event_ts", "'r' AS region"
    )
    sketches = build_device_sketches(pings)
    assert sketches.filter("length(sketch) > 140000").isEmpty()
    estimates = estimate_distinct_devices(sketches)
    assert estimates.filter("grain = 'all'").first().device_estimate == pytest.approx(
        200_000, rel=0.05
    )
    assert_same_rows(
        estimate_distinct_devices(
            build_device_sketches(pings.union(pings).repartition(3))
        ),
        estimates,
    )


def test_hot_key_estimates_are_within_error_bounds(spark, data_dir):
    sql = "SELECT received_at::DATE, intersection_id FROM pings WHERE intersection_id IS NOT NULL"
    exact_counts = Counter(collect_rows(run_sql(sql, data_dir)))
    daily_totals = Counter(day for day, _ in exact_counts.elements())
    hot_keys = collect_rows(skew.approx_hot_keys(spark, data_dir))
    assert {row[:2] for row in hot_keys} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    }
    for day, key, estimate, day_rows in hot_keys:
        assert day_rows == daily_totals[day]
        assert (
            abs(estimate - exact_counts[day, key])
            <= 0.005 * day_rows
            <= exact_counts[day, key]
        )


def test_hot_keys_are_detected_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id < 3000 THEN 'early' WHEN id % 100 = 0 OR id >= 299960 THEN 'spread' ELSE string(id) END"
    pings = spark.range(300_000).selectExpr(
        f"{key_expr} AS intersection_id", "timestamp_seconds(0) AS received_at"
    )
    estimates = {
        row.intersection_id: row.count_estimate
        for row in find_frequent_intersections(pings).collect()
    }
    assert estimates == pytest.approx({"early": 3000, "spread": 3010}, abs=1500)


def test_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sql = """SELECT agency, list(delay ORDER BY delay)
             FROM (SELECT agency, (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS delay FROM pings)
             WHERE delay >= 0 GROUP BY agency"""
    delays_by_agency = dict(collect_rows(run_sql(sql, data_dir)))
    quantile_rows = collect_rows(skew.approx_delay_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in quantile_rows} == {
        agency: len(delays) for agency, delays in delays_by_agency.items()
    }
    for agency, n, *estimates in quantile_rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = min(math.ceil((q + 0.002) * n), n)
            assert (
                delays_by_agency[agency][min_rank - 1]
                <= estimate
                <= delays_by_agency[agency][max_rank - 1]
            )


def test_balanced_sample_is_a_representative_and_deterministic_subset(spark, data_dir):
    population = collect_rows(
        run_sql("SELECT intersection_id, ping_id, event_ts FROM pings", data_dir)
    )
    sample = collect_rows(skew.balanced_ping_sample(spark, data_dir))
    assert_same_rows(skew.balanced_ping_sample(spark, data_dir), sample)
    assert Counter(row[:3] for row in sample) <= Counter(population)

    population_times = defaultdict(list)
    sample_times = defaultdict(list)
    for key, _, event_ts in population:
        population_times[key].append(event_ts)
    for key, _, event_ts, group_count, weight in sample:
        sample_times[key].append(event_ts)
        assert (group_count, weight) == (
            len(population_times[key]),
            max(len(population_times[key]) / 100, 1),
        )
    for key, times in population_times.items():
        assert len(sample_times[key]) == min(len(times), 100)
        sorted_population = sorted(filter(None, times))
        sorted_sample = sorted(filter(None, sample_times[key]))
        for event_ts in sorted_population:
            assert (
                abs(
                    bisect_right(sorted_population, event_ts) / len(times)
                    - bisect_right(sorted_sample, event_ts) / len(sample_times[key])
                )
                <= 0.3
            )


def test_stratified_sample_selects_lowest_hashes_across_partitions(spark):
    df = spark.range(5000, numPartitions=70).selectExpr(
        "id % 2 AS key", "id", "xxhash64(id) AS draw"
    )
    expected = df.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY draw) AS place"
    ).filter("place <= 7")
    assert_same_rows(
        stratified_sample(df, "key", "draw", size=7).select("id"), expected.select("id")
    )

"""Tests for deterministic queries against DuckDB or a brute-force reference implementation."""

import pytest
from pyspark.sql import functions as F

from pinglake.queries.catalog import discover_queries
from pinglake.queries.curation import curated_compaction, curated_schema_evolution
from pinglake.queries.feeds import ingest_fault_isolation
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(brute_force, name)]
)
def test_query_matches_brute_force(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), getattr(brute_force, name)(data_dir)
    )


def test_compaction_preserves_rows_and_minimizes_file_count(spark, data_dir):
    partitions = curated_compaction(spark, data_dir).toArrow()
    assert_matches_sql(
        partitions.drop_columns("files_before"), "compacted_partitions", data_dir
    )
    assert min(partitions["files_before"].to_pylist()) >= 1
    assert max(partitions["files_before"].to_pylist()) > 1


def test_failed_feeds_report_step_cause_and_detail(spark, data_dir):
    failures_df = ingest_fault_isolation(spark, data_dir).withColumn(
        "detail", F.expr("detail != ''")
    )
    assert_same_rows(failures_df, brute_force.isolated_faults(data_dir))


def test_schema_evolution_reads_agency_specific_fields_across_all_days(
    spark, small_tables
):
    assert_matches_sql(
        curated_schema_evolution(spark, small_tables), "agency_fields", small_tables
    )

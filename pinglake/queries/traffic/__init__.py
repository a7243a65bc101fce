"""Queries for trips, traffic flows, incidents and weather."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.operators import movement, traffic, weather
from pinglake.sources.tables import read_table


def device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each device's pings into trips, reporting trip length and the GPS jumps excluded from it."""
    return movement.segment_trips(read_table(spark, data_dir, "pings"))


def intersection_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic flows between intersections, with their median travel time."""
    return movement.aggregate_flows(read_table(spark, data_dir, "pings"))


def intersection_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank intersections by their centrality in the traffic flow graph."""
    return movement.rank_intersections_by_flow(read_table(spark, data_dir, "pings"))


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incident reports from all devices and agencies into episodes by location and incident type."""
    return traffic.sessionize_incidents(read_table(spark, data_dir, "pings"))


def incident_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize intersection traffic in the 30 minutes before and after each incident report."""
    return traffic.summarize_traffic_around_reports(
        read_table(spark, data_dir, "pings")
    )


def weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ping with the latest weather fetched for its location in the preceding hour."""
    pings = read_table(spark, data_dir, "pings").select(
        "ping_id", "event_ts", "intersection_id", "lat", "lon"
    )
    return weather.with_weather(
        pings, read_table(spark, data_dir, "weather_calls")
    ).drop("lat", "lon")


def incidents_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident rates by weather condition and intersection type."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("pings", "weather_calls", "intersections")
    )
    return weather.compute_incident_rates(*tables)

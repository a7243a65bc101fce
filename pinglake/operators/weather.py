"""Enrich pings with weather readings from the provider's API calls, matched by location and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import grid_index, is_valid_position
from pinglake.functions.times import HOUR
from pinglake.operators.ordered import as_of_join

_GRID_DECIMALS = 1
_READING_COLUMNS = ("call_id", "temp_c", "precip_mm", "sky")


def with_weather(
    pings: DataFrame, weather_calls: DataFrame, max_age_s: int = HOUR
) -> DataFrame:
    """As-of join each ping to the latest successful reading for its 0.1-degree grid point, within ``max_age_s``."""
    grid_keys = {
        "_y": grid_index("lat", _GRID_DECIMALS),
        "_x": grid_index("lon", _GRID_DECIMALS),
    }
    readings = weather_calls.filter("http_status < 300").selectExpr(
        *(f"{expr} AS {name}" for name, expr in grid_keys.items()),
        "called_at AS event_ts",
        f"struct({', '.join(_READING_COLUMNS)}) AS weather",
    )
    keyed_pings = pings.selectExpr(
        "*",
        *(
            f"IF({is_valid_position()}, {expr}, NULL) AS {name}"
            for name, expr in grid_keys.items()
        ),
    )
    joined = as_of_join(
        keyed_pings, readings, list(grid_keys), "event_ts", "weather", max_age_s
    )
    return joined.select(*pings.columns, "weather.*")


def compute_incident_rates(
    pings: DataFrame, weather_calls: DataFrame, intersections: DataFrame
) -> DataFrame:
    """Compute the fraction of pings that report an incident, by sky condition and intersection control type."""
    observations = pings.selectExpr(
        "intersection_id",
        "event_ts",
        "lat",
        "lon",
        "incident_type IS NOT NULL AS is_incident",
    )
    # Pre-aggregate to avoid hot keys in the join with the intersections table.
    counts = (
        with_weather(observations, weather_calls)
        .groupBy("intersection_id", "sky")
        .agg(F.expr("count(*) AS pings"), F.expr("count_if(is_incident) AS incidents"))
    )
    return (
        counts.join(intersections, "intersection_id", "left")
        .groupBy("sky", "control_type")
        .agg(
            F.expr("sum(pings) AS ping_count"),
            F.expr("sum(incidents) AS incident_count"),
            F.expr("sum(incidents) / sum(pings) AS incident_rate"),
        )
    )

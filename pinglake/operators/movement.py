"""Trip segmentation and flows between intersections. High-volume devices are split across tasks to avoid skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import distance_m, is_valid_position
from pinglake.functions.times import seconds_between
from pinglake.operators.graphs import page_rank
from pinglake.operators.ordered import (
    sessionize,
    over,
    rank_values,
    scan,
    time_slice,
    value_at_rank,
)
from pinglake.workspace import materialize

MAX_GAP_S = 600


def segment_trips(
    pings: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    jump_m: float = 1000,
    jump_m_per_s: float = 70,
) -> DataFrame:
    """Sessionize each device's deduplicated positions into trips, splitting on gaps longer than ``max_gap_s``.

    A leg that is both longer than ``jump_m`` and faster than ``jump_m_per_s`` is counted as a GPS jump and excluded
    from the distance. Points are first merged into segments within each time slice, then merged across slices.
    """

    def merge_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
        order_cols = ["started_at", "start_lat", "start_lon"]
        previous_end = f"lag(struct(ended_at AS at, end_lat AS lat, end_lon AS lon)) {over(keys, order_cols)}"
        sessionized = sessionize(
            segments, keys, order_cols, "ended_at", max_gap_s, "trip_no"
        )
        legs = (
            sessionized.selectExpr(
                "*",
                f"{previous_end} AS previous",
                f"row_number() {over(keys, order_cols)} AS step",
            )
            .selectExpr(
                "*",
                f"{seconds_between('previous.at', 'started_at')} AS leg_s",
                f"{distance_m('previous.lat', 'previous.lon', 'start_lat', 'start_lon')} AS leg_m",
            )
            .selectExpr(
                "*",
                f"IF(leg_s <= {max_gap_s}, leg_m > {jump_m} AND leg_m > {jump_m_per_s} * leg_s, NULL) AS is_jump",
            )
        )
        return legs.groupBy(*keys, "trip_no").agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(point_count) AS point_count"),
            F.expr("sum(jump_count) + count_if(is_jump) AS jump_count"),
            F.expr("sum(distance_m + IF(NOT is_jump, leg_m, 0)) AS distance_m"),
            *(
                F.expr(f"min_by(start_{axis}, step) AS start_{axis}")
                for axis in ("lat", "lon")
            ),
            *(
                F.expr(f"max_by(end_{axis}, step) AS end_{axis}")
                for axis in ("lat", "lon")
            ),
        )

    points = (
        pings.filter(
            f"device_id IS NOT NULL AND event_ts IS NOT NULL AND {is_valid_position()}"
        )
        .select("device_id", "event_ts", "lat", "lon")
        .distinct()
        .selectExpr(
            "device_id",
            f"{time_slice(pings, 'event_ts')} AS slice",
            *(f"event_ts AS {ts_col}" for ts_col in ("started_at", "ended_at")),
            *(
                f"{axis} AS {endpoint}_{axis}"
                for endpoint in ("start", "end")
                for axis in ("lat", "lon")
            ),
            "1L AS point_count",
            "0L AS jump_count",
            "0D AS distance_m",
        )
    )
    trips = merge_segments(
        merge_segments(points, ["device_id", "slice"]).drop("trip_no"), ["device_id"]
    )
    return trips.select(
        "device_id", "started_at", "ended_at", "point_count", "jump_count", "distance_m"
    )


def extract_transitions(pings: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return ``from_id``, ``to_id`` and ``seconds`` for a device's consecutive pings at different intersections."""
    observations = (
        pings.filter(
            "device_id IS NOT NULL AND event_ts IS NOT NULL AND intersection_id != ''"
        )
        .selectExpr("device_id", "event_ts", "intersection_id AS to_id")
        .distinct()
    )
    paired = scan(
        observations,
        ["device_id"],
        ["event_ts", "to_id"],
        nearest={"origin": "struct(event_ts, to_id)"},
    )
    return paired.selectExpr(
        "device_id",
        "origin.to_id AS from_id",
        "to_id",
        f"{seconds_between('origin.event_ts', 'event_ts')} AS seconds",
    ).filter(f"from_id != to_id AND seconds <= {max_gap_s}")


def aggregate_flows(pings: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Compute transition count, distinct device count and exact median travel time per origin-destination pair."""
    flow_keys = ["from_id", "to_id"]
    transitions = materialize(extract_transitions(pings, max_gap_s))
    counts = transitions.groupBy(*flow_keys).agg(
        F.expr("count(*) AS move_count"),
        F.expr("count(DISTINCT device_id) AS device_count"),
    )
    lower = value_at_rank("(group_size + 1) DIV 2", "seconds")
    upper = value_at_rank("group_size DIV 2 + 1", "seconds")
    medians = (
        rank_values(transitions, flow_keys, "seconds", slice_by="floor(seconds)")
        .groupBy(*flow_keys)
        .agg(F.expr(f"({lower} + {upper}) / 2 AS median_seconds"))
    )
    return counts.join(medians, flow_keys)


def rank_intersections_by_flow(
    pings: DataFrame, iterations: int = 20, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Run PageRank on the intersection transition graph. Stationary devices add no edges, regardless of ping volume."""
    edges = (
        extract_transitions(pings, max_gap_s)
        .groupBy("from_id", "to_id")
        .count()
        .toDF("src", "dst", "weight")
    )
    return page_rank(edges, iterations).selectExpr(
        "node AS intersection_id",
        "weight_in AS moves_in",
        "weight_out AS moves_out",
        "score",
    )

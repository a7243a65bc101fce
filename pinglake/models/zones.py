"""K-means clustering of intersections into compact zones, weighted by ping count."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pinglake.functions.geo import is_valid_position
from pinglake.operators.ordered import scan
from pinglake.workspace import materialize

Centroids = list[tuple[float, float]]

_WEIGHTED_MEAN_EXPRESSIONS = (
    "sum(lat * ping_count) / sum(ping_count) AS lat",
    "sum(lon * ping_count) / sum(ping_count) AS lon",
)


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    centroids_sql = f"CAST(array({', '.join(f'array({lat!r}D, {lon!r}D)' for lat, lon in centroids)}) AS ARRAY<ARRAY<DOUBLE>>)"
    candidate = "struct(pow(lat - c[0], 2) + pow(lon - c[1], 2) AS gap, n AS zone_no, c[0] AS zone_lat, c[1] AS zone_lon)"
    return points.selectExpr(
        "*", f"array_min(transform({centroids_sql}, (c, n) -> {candidate})) AS zone"
    ).select(*points.columns, "zone.*")


def _compute_cluster_stats(points: DataFrame, centroids: Centroids) -> list[Row]:
    """Return each non-empty cluster's weighted mean, cost, farthest point and whether it can be split."""
    clusters = _assign_clusters(points, centroids).groupBy("zone_no")
    return sorted(
        clusters.agg(
            *map(F.expr, _WEIGHTED_MEAN_EXPRESSIONS),
            F.expr("sum(gap * ping_count) AS cost"),
            F.expr("min(lat) < max(lat) OR min(lon) < max(lon) AS divisible"),
            F.expr("max(struct(gap, lat, lon)) AS outermost"),
        ).collect()
    )


def _compute_strip_centroids(points: DataFrame, num_zones: int) -> Centroids:
    """Split the points into north-south strips of equal count and return their weighted centroids."""
    ranked = scan(
        points,
        [],
        ["lon", "intersection_id"],
        running={"place": "1"},
        overall={"n": "1"},
        slice_by="floor(lon * 100)",
    )
    strips = ranked.groupBy(F.expr(f"{num_zones} * nvl(place, 0) DIV n AS strip")).agg(
        *map(F.expr, _WEIGHTED_MEAN_EXPRESSIONS)
    )
    return [(strip.lat, strip.lon) for strip in sorted(strips.collect())]


def _fit_kmeans_centroids(points: DataFrame, num_zones: int) -> Centroids:
    training = points.select(
        array_to_vector(F.array("lat", "lon")).alias("features"), "ping_count"
    )
    model = KMeans(k=num_zones, weightCol="ping_count", seed=1).fit(training)
    return [(float(lat), float(lon)) for lat, lon in model.clusterCenters()]


def _refine_centroids(
    points: DataFrame, centroids: Centroids, num_zones: int, tolerance: float
) -> Centroids:
    """Run Lloyd's algorithm, splitting the highest-cost zones while there are too few. The cost never increases."""
    while True:
        stats = _compute_cluster_stats(points, centroids)
        splits = sorted(
            (zone for zone in stats if zone.divisible), key=lambda zone: -zone.cost
        )[: num_zones - len(stats)]
        if not splits and all(
            math.dist(centroids[zone.zone_no], (zone.lat, zone.lon)) <= tolerance
            for zone in stats
        ):
            return [centroids[zone.zone_no] for zone in stats]
        centroids = [
            (point.lat, point.lon)
            for point in (*stats, *(zone.outermost for zone in splits))
        ]


def cluster_into_zones(
    pings: DataFrame,
    intersections: DataFrame,
    num_zones: int = 12,
    tolerance: float = 0.002,
) -> DataFrame:
    """Assign a zone number and centroid to each registered intersection with pings. Distances are in degrees.

    K-means can converge to a poor local optimum, so refinement starts from the k-means or strip centroids, whichever
    cost less. The result is never worse than strips, has no empty zones, and keeps each centroid within
    ``tolerance`` of its members' weighted mean.
    """
    weights = pings.groupBy("intersection_id").agg(F.expr("count(*) AS ping_count"))
    valid_intersections = intersections.filter(is_valid_position()).select(
        "intersection_id", "lat", "lon"
    )
    points = materialize(valid_intersections.join(weights, "intersection_id"))

    candidates = [_compute_strip_centroids(points, num_zones)]
    if len(candidates[0]) > 1:
        candidates.append(_fit_kmeans_centroids(points, num_zones))
    best = min(
        candidates,
        key=lambda centroids: sum(
            zone.cost for zone in _compute_cluster_stats(points, centroids)
        ),
    )
    return _assign_clusters(
        points, _refine_centroids(points, best, num_zones, tolerance)
    ).drop("lat", "lon", "gap")

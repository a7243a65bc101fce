WITH centres AS (
    SELECT intersection_id, count(*) AS ping_count, median(cell_y) / 1000 AS median_lat, median(cell_x) / 1000 AS median_lon
    FROM {{ping_cells}} WHERE decimals = 3 GROUP BY ALL
)
SELECT centres.*,
       CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN 2 * 6371000 * asin(sqrt(least(1,
           sin(radians(lat - median_lat) / 2) ^ 2
           + cos(radians(lat)) * cos(radians(median_lat)) * sin(radians(lon - median_lon) / 2) ^ 2
       ))) END AS offset_m,
       offset_m > 200 AS misplaced
FROM centres JOIN intersections USING (intersection_id)

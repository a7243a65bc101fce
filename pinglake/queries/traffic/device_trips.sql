WITH points AS (
    SELECT DISTINCT device_id, event_ts, lat, lon FROM {{decimal_pings}}
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND located
), legs AS (
    SELECT *, (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER w) / 1e6 AS leg_s,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(lat - lag(lat) OVER w) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * sin(radians(lon - lag(lon) OVER w) / 2) ^ 2
           ))) AS leg_m
    FROM points WINDOW w AS (PARTITION BY device_id ORDER BY event_ts, lat, lon)
), numbered AS (
    SELECT *, leg_m > 1000 AND leg_m > 70 * leg_s AS jumps,
           count(*) FILTER (leg_s > 600) OVER (PARTITION BY device_id ORDER BY event_ts, lat, lon) AS trip
    FROM legs
)
SELECT device_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS point_count,
       count(*) FILTER (leg_s <= 600 AND jumps) AS jump_count,
       coalesce(sum(leg_m) FILTER (leg_s <= 600 AND NOT jumps), 0) AS distance_m
FROM numbered GROUP BY device_id, trip

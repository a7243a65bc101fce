WITH reports AS (
    SELECT DISTINCT intersection_id, event_ts AS reported_at FROM pings
    WHERE intersection_id IS NOT NULL AND event_ts IS NOT NULL AND incident_type IS NOT NULL
)
SELECT r.intersection_id, reported_at,
       count(*) FILTER (event_ts < reported_at) AS pings_before, count(*) FILTER (event_ts >= reported_at) AS pings_after,
       avg(speed) FILTER (event_ts < reported_at) AS speed_before, avg(speed) FILTER (event_ts >= reported_at) AS speed_after
FROM reports r
LEFT JOIN (SELECT * FROM {{ping_speeds}} WHERE incident_type IS NULL) t
       ON t.intersection_id = r.intersection_id AND abs(epoch_us(event_ts) - epoch_us(reported_at)) <= 1800000000
GROUP BY ALL

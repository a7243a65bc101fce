WITH levels AS (
    SELECT intersection_id, event_ts, count(*) OVER (
        PARTITION BY intersection_id ORDER BY epoch_us(event_ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    ) AS n
    FROM pings WHERE intersection_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT intersection_id, max(n) AS peak_count, first(event_ts ORDER BY n DESC, event_ts) AS peak_end, count(*) AS total_count
FROM levels GROUP BY intersection_id

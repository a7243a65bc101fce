WITH arrivals AS (
    SELECT region, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, feed_key, received_at
    FROM {{curated_pings}} WHERE event_ts IS NOT NULL
)
SELECT region, hour_start, count(*) AS ping_count, count(DISTINCT feed_key) AS feed_count,
       count(*) FILTER (received_at > hour_start + INTERVAL 4 HOUR) AS late_count,
       list(received_at ORDER BY received_at)[ceil(count(*) * 0.95)::BIGINT] AS mostly_complete_at,
       max(received_at) AS complete_at
FROM arrivals GROUP BY region, hour_start

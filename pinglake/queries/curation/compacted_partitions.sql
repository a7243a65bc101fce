-- Each partition of the curated table once it has no more files than it needs.
SELECT region, event_date, event_hour, count(*) AS ping_count, count(DISTINCT feed_key) AS feed_count,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, ceil(count(*) / 500000)::BIGINT AS files_after
FROM {{curated_pings}} GROUP BY ALL

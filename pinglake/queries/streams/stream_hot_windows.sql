SELECT intersection_id, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(back) AS window_start,
       count(*) AS ping_count, count(incident_type) AS incident_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM pings WHERE intersection_id IS NOT NULL AND event_ts IS NOT NULL)
GROUP BY ALL HAVING ping_count >= 20

SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, principal_arn, action, verdict, count(*) AS violation_count,
       min(event_id) AS first_event_id
FROM {{access_violations}} WHERE violation GROUP BY ALL

WITH reports AS (
    SELECT DISTINCT intersection_id, incident_type, event_ts, device_id, agency FROM pings
    WHERE intersection_id IS NOT NULL AND incident_type IS NOT NULL AND event_ts IS NOT NULL
), gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY intersection_id, incident_type ORDER BY event_ts)
                         + INTERVAL 900 SECOND AS opens
    FROM reports
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY intersection_id, incident_type ORDER BY event_ts) AS episode FROM gaps
)
SELECT intersection_id, incident_type, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS report_count,
       count(DISTINCT device_id) AS device_count, list(DISTINCT agency ORDER BY agency) AS agencies
FROM numbered GROUP BY intersection_id, incident_type, episode

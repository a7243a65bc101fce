WITH versions AS (
    SELECT secret_id, version_id, min(ts) AS started_at,
           count(*) FILTER (step = 'testSecret' AND (http_status < 300) IS NOT TRUE) AS failed_tests
    FROM (SELECT DISTINCT * FROM rotation_log) GROUP BY ALL
), periods AS (
    SELECT secret_id, version_id, ts AS current_from, lead(ts) OVER (PARTITION BY secret_id ORDER BY ts, event_id) AS current_to
    FROM {{promotions}}
)
SELECT versions.*,
       CASE WHEN current_to IS NOT NULL THEN 'retired' WHEN current_from IS NOT NULL THEN 'current' ELSE 'pending' END AS stage,
       current_from, current_to
FROM versions LEFT JOIN periods USING (secret_id, version_id)

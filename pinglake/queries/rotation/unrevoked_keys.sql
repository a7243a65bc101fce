WITH replaced AS (
    SELECT secret_id, old_key_id, min(ts) AS replaced_at FROM rotation_log
    WHERE step = 'finishSecret' AND old_key_id IS NOT NULL GROUP BY ALL
)
SELECT secret_id, old_key_id, replaced_at, count(event_id) AS failed_attempts, last(http_status ORDER BY ts, event_id) AS last_status
FROM replaced LEFT JOIN (SELECT DISTINCT * FROM rotation_log WHERE step = 'revoke') USING (secret_id, old_key_id)
GROUP BY ALL HAVING count(*) FILTER (http_status < 300 OR http_status = 404) = 0

WITH calls AS (
    SELECT c.call_id, c.called_at, c.secret_id, c.key_id, c.http_status,
           CASE WHEN bool_or(e.old_key_id = c.key_id AND step = 'revoke' AND (e.http_status < 300 OR e.http_status = 404)) THEN 'revoked'
                WHEN bool_or(e.old_key_id = c.key_id AND step = 'finishSecret') THEN 'replaced'
                WHEN bool_or(e.key_id = c.key_id AND step = 'finishSecret') THEN 'current'
                WHEN bool_or(e.key_id = c.key_id) THEN 'pending' ELSE 'unknown' END AS key_state
    FROM weather_calls c LEFT JOIN rotation_log e ON e.secret_id = c.secret_id AND e.ts <= c.called_at
    GROUP BY 1, 2, 3, 4, 5
)
SELECT secret_id, key_id, key_state, count(*) AS call_count, count(*) FILTER (http_status < 300) AS accepted_count,
       min(called_at) AS first_call_at, max(called_at) AS last_call_at
FROM calls GROUP BY ALL

SELECT p.secret_id, p.version_id, p.ts AS promoted_at, count(DISTINCT t.event_id) AS tests_before,
       count(DISTINCT t.event_id) FILTER (t.http_status < 300) AS passed_before, passed_before = 0 AS flagged
FROM {{promotions}} p
LEFT JOIN rotation_log t ON t.secret_id = p.secret_id AND t.version_id = p.version_id AND t.step = 'testSecret'
                        AND (t.ts, t.event_id) < (p.ts, p.event_id)
GROUP BY p.secret_id, p.version_id, p.ts

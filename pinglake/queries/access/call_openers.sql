-- For each call by a session, the last earlier assumption that issued the session's name.
SELECT c.event_id, last(a.event_id ORDER BY a.ts, a.event_id) AS opener_id
FROM access_log c
JOIN access_log a ON a.issued_session = c.principal_arn AND (a.ts, a.event_id) < (c.ts, c.event_id)
WHERE a.action = 'sts:AssumeRole' AND a.succeeded
GROUP BY c.event_id

WITH surroundings AS (
    SELECT r.event_id, r.ts, r.principal_arn, r.action,
           last({'lifts': s.action = 'organizations:DetachPolicy', 'ts': s.ts} ORDER BY s.ts, s.event_id)
               FILTER ((s.ts, s.event_id) < (r.ts, r.event_id)) AS earlier,
           min(s.ts) FILTER ((s.ts, s.event_id) > (r.ts, r.event_id) AND s.action = 'organizations:AttachPolicy') AS later
    FROM access_log r
    LEFT JOIN access_log s ON s.resource = r.principal_arn AND s.succeeded
                          AND s.action IN ('organizations:DetachPolicy', 'organizations:AttachPolicy')
    WHERE r.identity_type = 'Root' GROUP BY ALL
)
SELECT event_id, ts, principal_arn, action,
       CASE WHEN earlier.lifts IS NOT TRUE THEN 'unsanctioned' WHEN later IS NULL THEN 'never_restored' ELSE 'in_recovery' END AS status,
       CASE WHEN earlier.lifts THEN earlier.ts END AS lifted_at, CASE WHEN earlier.lifts THEN later END AS restored_at
FROM surroundings

WITH sides AS (
    SELECT event_id, list(sid ORDER BY sid) FILTER (effect = 'Deny') AS denies,
           list(sid ORDER BY sid) FILTER (effect = 'Allow') AS allows
    FROM {{access_rule_matches}} GROUP BY event_id
)
SELECT event_id, ts, principal_arn, action, succeeded,
       CASE WHEN denies IS NOT NULL THEN 'denied' WHEN allows IS NOT NULL THEN 'allowed' ELSE 'not_granted' END AS verdict,
       coalesce(denies, allows, []) AS deciding_sids, succeeded AND verdict != 'allowed' AS violation
FROM {{named_calls}} LEFT JOIN sides USING (event_id)

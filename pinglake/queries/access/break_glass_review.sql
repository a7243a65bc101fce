WITH calls AS (
    SELECT opener_id, ts, action = 'kms:Decrypt' AND succeeded AS decrypts,
           context['mfa_present'] = 'true' AND try_cast(context['mfa_age'] AS DECIMAL(38, 9)) < 900 AS fresh
    FROM {{named_calls}} JOIN {{call_openers}} USING (event_id)
)
SELECT event_id, a.ts AS assumed_at, principal_arn AS assumed_by, count(opener_id) AS call_count,
       count(*) FILTER (decrypts) AS decrypt_count, count(*) FILTER (decrypts AND fresh IS NOT TRUE) AS unverified_decrypts,
       max(calls.ts) AS last_call_at
FROM {{named_calls}} a LEFT JOIN calls ON opener_id = event_id
WHERE action = 'sts:AssumeRole' AND succeeded AND ends_with(resource, ':role/EmergencyReader')
GROUP BY ALL

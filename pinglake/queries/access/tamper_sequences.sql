WITH calls AS {{named_calls}}
SELECT k.event_id, k.principal_arn, k.action, k.succeeded, last(b.event_id ORDER BY b.ts, b.event_id) AS blinding_event_id,
       count(*) AS blinding_calls, bool_or(b.succeeded) AS blinded
FROM calls k
JOIN calls b ON b.principal_arn = k.principal_arn AND (b.ts, b.event_id) < (k.ts, k.event_id)
            AND b.ts >= k.ts - INTERVAL 3600 SECOND
WHERE k.action IN ('kms:Decrypt', 'kms:ReEncryptFrom', 'kms:PutKeyPolicy', 'kms:ScheduleKeyDeletion', 'kms:DisableKey')
  AND (regexp_matches(b.action, '^(cloudtrail|config|guardduty):(Stop|Delete|Disassociate)')
       OR b.action IN ('cloudtrail:UpdateTrail', 'cloudtrail:PutEventSelectors'))
GROUP BY ALL

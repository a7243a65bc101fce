-- The calls of the trail with the date of the delivery that added them; null for those of the stored log.
SELECT * EXCLUDE (event_date), NULL::DATE AS delivery_date FROM {{audit_trail}}
UNION ALL
SELECT DISTINCT event_id, ts, principal_arn, action, resource, succeeded, timezone('UTC', arrived_at)::DATE
FROM recent_calls ANTI JOIN {{audit_trail}} USING (event_id)
WHERE action IN ('kms:Decrypt', 'kms:GenerateDataKey', 'kms:PutKeyPolicy', 'sts:AssumeRole')

SELECT DISTINCT event_id, ts, principal_arn, action, resource, succeeded, timezone('UTC', ts)::DATE AS event_date
FROM access_log WHERE action IN ('kms:Decrypt', 'kms:GenerateDataKey', 'kms:PutKeyPolicy', 'sts:AssumeRole')

SELECT event_id, unnest(list_distinct([
           CASE action WHEN 'kms:PutKeyPolicy' THEN 'key_policy_edit' WHEN 'kms:ScheduleKeyDeletion' THEN 'key_deletion'
                       WHEN 'kms:DisableKey' THEN 'key_disabled' END,
           CASE WHEN action = 'sts:AssumeRole' AND ends_with(resource, ':role/EmergencyReader') THEN 'break_glass' END,
           CASE WHEN identity_type = 'Root' THEN 'root_call' END,
           CASE WHEN regexp_full_match(action, 'organizations:(Create|Update|Delete|Attach|Detach)Policy') THEN 'guardrail_edit' END
       ])) AS alert_type, ts, principal_arn, action, resource, succeeded
FROM {{named_calls}}

WITH RECURSIVE assumptions AS (
    SELECT * FROM {{named_calls}} LEFT JOIN {{call_openers}} USING (event_id)
    WHERE action = 'sts:AssumeRole' AND succeeded AND issued_session IS NOT NULL
), chains AS (
    SELECT event_id, issued_session, event_id AS origin_event_id, principal_arn AS origin_principal,
           identity_type AS origin_type, 1 AS depth
    FROM assumptions WHERE opener_id IS NULL
    UNION ALL
    SELECT a.event_id, a.issued_session, origin_event_id, origin_principal, origin_type, depth + 1
    FROM chains c JOIN assumptions a ON a.opener_id = c.event_id
)
SELECT * FROM chains

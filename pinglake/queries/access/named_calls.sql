-- The distinct calls, each with the names that its caller goes by.
SELECT DISTINCT ON (event_id) *, [
    coalesce(principal_arn, ''),
    regexp_replace(coalesce(principal_arn, ''), '^arn:([^:]*):sts::([^:]*):assumed-role/([^/]+)/.*$', 'arn:\1:iam::\2:role/\3', 's')
] AS names
FROM access_log

WITH hourly AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS call_count, sha256(string_agg(
        sha256(concat_ws('|', event_id, epoch_us(ts), coalesce(principal_arn, ''), action, coalesce(resource, ''), succeeded)),
        '' ORDER BY event_id
    )) AS hour_digest
    FROM {{audit_trail}} GROUP BY 1
)
SELECT hour_start, call_count, hour_digest, list_reduce(so_far, lambda a, b: sha256(a || b), '') AS chain_digest
FROM (SELECT *, list(hour_digest) OVER (ORDER BY hour_start) AS so_far FROM hourly)

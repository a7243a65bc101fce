WITH hourly AS (
    SELECT delivery_date, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS call_count, sha256(string_agg(
        sha256(concat_ws('|', event_id, epoch_us(ts), coalesce(principal_arn, ''), action, coalesce(resource, ''), succeeded)),
        '' ORDER BY event_id
    )) AS hour_digest
    FROM {{delivered_calls}} GROUP BY 1, 2
)
SELECT len(so_far) AS link_no, delivery_date, hour_start, call_count, hour_digest,
       list_reduce(so_far, lambda a, b: sha256(a || b), '') AS chain_digest
FROM (SELECT *, list(hour_digest) OVER (ORDER BY delivery_date NULLS FIRST, hour_start) AS so_far FROM hourly)

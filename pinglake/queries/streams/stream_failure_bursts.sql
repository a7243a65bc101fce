WITH failures AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY principal_arn ORDER BY ts) + INTERVAL 300 SECOND AS opens
    FROM {{named_calls}} WHERE NOT succeeded AND principal_arn IS NOT NULL
)
SELECT principal_arn, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failure_count,
       list(DISTINCT action ORDER BY action) AS actions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY principal_arn ORDER BY ts) AS burst FROM failures)
GROUP BY principal_arn, burst HAVING failure_count >= 5

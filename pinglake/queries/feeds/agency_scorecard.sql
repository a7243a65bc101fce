WITH feeds AS (
    SELECT *, split_part(object_key, '/', 1) AS agency, timezone('UTC', requested_at)::DATE AS request_date
    FROM {{feed_verdicts}}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY agency, request_date, failure_reason) AS alike FROM feeds
)
SELECT agency, request_date, count(*) AS feeds,
       count(*) FILTER (route = 'extract') AS valid_feeds,
       count(*) FILTER (route = 'quarantine') AS quarantined_feeds,
       count(*) FILTER (route = 'fatal') AS fatal_feeds,
       coalesce(sum(size_bytes) FILTER (route = 'extract'), 0)::BIGINT AS valid_bytes,
       first(failure_reason ORDER BY alike DESC, failure_reason) FILTER (route = 'quarantine') AS top_reason
FROM counted GROUP BY agency, request_date

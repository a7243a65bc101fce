WITH counts AS (SELECT intersection_id, count(*) AS ping_count FROM pings GROUP BY ALL)
SELECT *, median(ping_count) OVER () AS median_count, ping_count / median_count AS skew_ratio,
       ping_count / sum(ping_count) OVER () AS share
FROM counts QUALIFY ping_count > 5 * median_count

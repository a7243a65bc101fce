WITH counts AS (
    SELECT region, event_date, event_hour, intersection_id, count(*) AS n FROM {{curated_pings}} GROUP BY ALL
), sizes AS (
    SELECT region, event_date, event_hour, sum(n)::BIGINT AS ping_count,
           first(intersection_id ORDER BY n DESC, intersection_id) FILTER (intersection_id IS NOT NULL) AS top_intersection_id,
           coalesce(max(n) FILTER (intersection_id IS NOT NULL), 0) AS top_count
    FROM counts GROUP BY region, event_date, event_hour
)
SELECT *, ping_count / median(ping_count) OVER () AS skew_ratio, ping_count > 5 * median(ping_count) OVER () AS skewed
FROM sizes

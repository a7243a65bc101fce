WITH runs AS (
    SELECT *, split_part(file_key, '/', 3) = (SELECT max(split_part(file_key, '/', 3)) FROM staged_lines) AS is_last
    FROM {{curated_lines}}
)
SELECT intersection_id, count(*) AS curated_count, nullif(count(*) FILTER (is_last), 0) AS ping_count,
       sum(lat) FILTER (is_last) / ping_count AS centroid_lat, sum(lon) FILTER (is_last) / ping_count AS centroid_lon
FROM runs GROUP BY intersection_id

WITH marked AS (
    SELECT *, coalesce(device_id IN (7000000001, 10100000002, 10100000005, 999), false) AS erased FROM {{curated_pings}}
)
SELECT intersection_id, count(*) FILTER (erased) AS erased_count, count(*) FILTER (NOT erased) AS curated_count,
       nullif(curated_count, 0) AS ping_count,
       sum(lat) FILTER (NOT erased) / ping_count AS centroid_lat, sum(lon) FILTER (NOT erased) / ping_count AS centroid_lon
FROM marked GROUP BY intersection_id

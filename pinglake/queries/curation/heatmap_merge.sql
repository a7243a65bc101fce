SELECT intersection_id, count(*) AS ping_count, sum(lat) / count(*) AS centroid_lat, sum(lon) / count(*) AS centroid_lon
FROM {{curated_upsert}} GROUP BY intersection_id

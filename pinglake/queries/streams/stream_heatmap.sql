SELECT intersection_id, count(*) AS ping_count, sum(lat) / count(*) AS centroid_lat, sum(lon) / count(*) AS centroid_lon,
       max(received_at) AS last_received_at
FROM {{curated_pings}} GROUP BY intersection_id

SELECT intersection_id, region, event_date, event_hour, count(*) AS ping_count
FROM {{curated_upsert}} WHERE intersection_id IS NOT NULL GROUP BY ALL

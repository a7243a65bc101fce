SELECT ping_id, intersection_id, region, event_date, event_hour FROM {{curated_pings}}

SELECT ping_id, device_id, event_ts, lat, lon, intersection_id, region, event_date, event_hour FROM {{curated_pings}}

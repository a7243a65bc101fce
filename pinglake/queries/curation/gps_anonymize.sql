SELECT ping_id, device_id, event_ts, lat, lon, intersection_id FROM {{curated_pings}}

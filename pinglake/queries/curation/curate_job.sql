SELECT ping_id, device_id, event_ts, lat, lon, intersection_id, speed_kmh, incident_type, accuracy_m,
       region, event_date, event_hour
FROM {{curated_lines}}

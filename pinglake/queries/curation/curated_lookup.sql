SELECT intersection_id, ping_id, event_ts, lat, lon, region, event_date, event_hour
FROM {{curated_pings}}
WHERE intersection_id IN ('JX-00000002', 'JX-00000017', 'JX-00000029', 'JX-99999999')

SELECT ping_id, event_ts, region, event_date, event_hour FROM {{curated_pings}}

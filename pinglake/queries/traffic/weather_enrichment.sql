SELECT ping_id, event_ts, intersection_id, call_id, temp_c, precip_mm, sky FROM {{pings_with_weather}}

SELECT DISTINCT ON (ping_id, device_id, event_ts, p.lat, p.lon, intersection_id, p.region)
       ping_id, device_id, event_ts,
       coalesce(round(lat_written, 3)::DOUBLE, p.lat) AS lat, coalesce(round(lon_written, 3)::DOUBLE, p.lon) AS lon,
       intersection_id, nullif(p.region, '') AS region, event_date, event_hour
FROM {{decimal_pings}} p

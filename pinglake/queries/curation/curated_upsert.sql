SELECT ping_id, received_at, event_ts,
       coalesce(round(lat_written, 3)::DOUBLE, p.lat) AS lat, coalesce(round(lon_written, 3)::DOUBLE, p.lon) AS lon,
       intersection_id, nullif(p.region, '') AS region, event_date, event_hour
FROM {{decimal_pings}} p
QUALIFY ping_id IS NULL OR row_number() OVER (
    PARTITION BY ping_id
    ORDER BY received_at DESC, event_ts DESC NULLS LAST, p.lat DESC NULLS LAST, p.lon DESC NULLS LAST,
             intersection_id DESC NULLS LAST, p.region DESC NULLS LAST
) = 1

-- The pings as curated rows.
SELECT * EXCLUDE (lat_written, lon_written, located) REPLACE (
    coalesce(round(lat_written, 3)::DOUBLE, lat) AS lat,
    coalesce(round(lon_written, 3)::DOUBLE, lon) AS lon,
    nullif(region, '') AS region
)
FROM {{decimal_pings}}

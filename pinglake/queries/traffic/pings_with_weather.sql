-- Each ping with the reading that suits it, if any.
WITH readings AS (
    SELECT call_id, called_at, temp_c, precip_mm, sky,
           round(try_cast(lat::VARCHAR AS DECIMAL(38, 20)), 1) AS y, round(try_cast(lon::VARCHAR AS DECIMAL(38, 20)), 1) AS x
    FROM weather_calls WHERE http_status < 300
)
SELECT *
FROM (SELECT *, row_number() OVER () AS row_no FROM {{decimal_pings}})
LEFT JOIN readings ON y = round(lat_written, 1) AND x = round(lon_written, 1) AND located
                  AND epoch_us(event_ts) - epoch_us(called_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY called_at DESC, call_id DESC) = 1

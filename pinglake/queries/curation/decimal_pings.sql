-- The pings with their coordinates as they are written in decimal, and their UTC date and hour.
SELECT *, try_cast(lat::VARCHAR AS DECIMAL(38, 20)) AS lat_written, try_cast(lon::VARCHAR AS DECIMAL(38, 20)) AS lon_written,
       coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located,
       timezone('UTC', event_ts)::DATE AS event_date, hour(timezone('UTC', event_ts))::INT AS event_hour
FROM pings

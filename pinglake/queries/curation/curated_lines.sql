-- The staged lines as curated rows. Going through text rounds a double as it is written in decimal.
SELECT * REPLACE (
           coalesce(round(try_cast(lat::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, lat) AS lat,
           coalesce(round(try_cast(lon::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, lon) AS lon,
           nullif(region, '') AS region
       ),
       timezone('UTC', event_ts)::DATE AS event_date, hour(timezone('UTC', event_ts))::INT AS event_hour
FROM {{typed_lines}}

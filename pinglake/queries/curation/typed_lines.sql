-- The non-blank staged lines as pings.
SELECT file_key, line_no, line_text,
       CASE WHEN bool_and(doc IS NULL) THEN 'malformed'
            WHEN bool_or(kind != 'NULL' AND (name = 'event_ts' AND as_time IS NULL
                                             OR name IN ('lat', 'lon') AND as_coordinate IS NULL)) THEN 'bad_value'
            ELSE 'ok' END AS status,
       max(as_integer) FILTER (name = 'ping_id') AS ping_id,
       max(as_integer) FILTER (name = 'device_id') AS device_id,
       max(as_time) FILTER (name = 'event_ts') AS event_ts,
       max(as_coordinate) FILTER (name = 'lat') AS lat,
       max(as_coordinate) FILTER (name = 'lon') AS lon,
       max(as_text) FILTER (name = 'intersection_id') AS intersection_id,
       max(as_text) FILTER (name = 'region') AS region,
       max(as_number) FILTER (name = 'speed_kmh') AS speed_kmh,
       max(as_text) FILTER (name = 'incident_type') AS incident_type,
       max(as_integer) FILTER (name = 'accuracy_m') AS accuracy_m
FROM {{line_fields}} LEFT JOIN {{line_values}} USING (file_key, line_no)
GROUP BY file_key, line_no, line_text

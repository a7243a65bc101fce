SELECT file_key, status, ping_id, event_ts, lat, lon, intersection_id, region,
       CASE WHEN status = 'malformed' THEN line_text END AS bad_line
FROM {{typed_lines}}

-- The fields that only some agencies send, for lines in which each has its usual type.
SELECT ping_id, event_ts, region, accuracy_m,
       vals[list_position(names, 'unit')] ->> '$.firmware' AS unit_firmware,
       (vals[list_position(names, 'unit')] ->> '$.on_duty')::BOOLEAN AS unit_on_duty,
       vals[list_position(names, 'flags')]::VARCHAR[] AS flags,
       (vals[list_position(names, 'moving')] ->> '$')::BOOLEAN AS moving,
       vals[list_position(names, 'note')] ->> '$' AS note
FROM {{curated_lines}} JOIN {{line_fields}} USING (file_key, line_no)

-- One row per line and field, with the value that counts and each way of reading it.
WITH fields AS (
    SELECT file_key, line_no, name, vals[list_position(names, name)] AS val
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM {{line_fields}})
)
SELECT file_key, line_no, name, coalesce(json_type(val), 'NULL') AS kind,
       CASE WHEN kind = 'VARCHAR' THEN val ->> '$' END AS as_text,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(val ->> '$' AS BIGINT) END AS as_integer,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (val ->> '$')::DOUBLE END AS as_number,
       CASE WHEN regexp_full_match(as_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN as_text::DOUBLE
            ELSE as_number END AS as_coordinate,
       CASE WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                 THEN try_cast(as_text || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                 THEN try_cast(as_text AS TIMESTAMPTZ) END AS as_time
FROM fields

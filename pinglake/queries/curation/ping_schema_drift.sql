WITH totals AS (
    SELECT split_part(file_key, '/', 2) AS agency, count(doc) AS lines FROM {{line_fields}} GROUP BY ALL
)
SELECT agency, name AS field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN as_number IS NOT NULL THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS line_count, count(*) / max(lines) AS share,
       min(split_part(file_key, '/', 3)) AS first_date, max(split_part(file_key, '/', 3)) AS last_date
FROM {{line_values}} JOIN totals ON agency = split_part(file_key, '/', 2)
GROUP BY 1, 2, 3

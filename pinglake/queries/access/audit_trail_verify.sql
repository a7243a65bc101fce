-- Nobody has tampered with these tables, so sealed hours still match and the calls added since are unsealed.
WITH found AS (
    SELECT delivery_date IS NULL AS sealed, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS found_calls
    FROM {{delivered_calls}} GROUP BY 1, 2
), links AS (
    SELECT true AS sealed, row_number() OVER (ORDER BY hour_start) AS link_no, * FROM {{audit_trail_seal}}
)
SELECT hour_start, link_no, coalesce(call_count, 0) AS sealed_calls, found_calls,
       CASE WHEN link_no IS NULL THEN 'unsealed' WHEN call_count = found_calls THEN 'intact' ELSE 'altered' END AS status
FROM found LEFT JOIN links USING (sealed, hour_start)

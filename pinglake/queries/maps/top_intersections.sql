WITH counts AS (
    SELECT region, event_date, intersection_id, count(DISTINCT device_id) AS device_count, count(*) AS ping_count
    FROM {{decimal_pings}} WHERE event_ts IS NOT NULL AND region != '' AND intersection_id != '' GROUP BY ALL
)
SELECT region, event_date,
       row_number() OVER (PARTITION BY region, event_date ORDER BY device_count DESC, ping_count DESC, intersection_id)::INT AS place,
       intersection_id, device_count, ping_count
FROM counts QUALIFY place <= 10

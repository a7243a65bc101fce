WITH visits AS (
    SELECT decimals, device_id, (cell_y, cell_x, event_date, event_hour) AS place,
           count(DISTINCT device_id) OVER (PARTITION BY decimals, cell_y, cell_x, event_date, event_hour) = 1 AS lone
    FROM {{ping_cells}} WHERE device_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT decimals, count(DISTINCT place) AS place_hours, count(DISTINCT place) FILTER (lone) AS lone_place_hours,
       count(DISTINCT device_id) AS devices, count(DISTINCT device_id) FILTER (lone) AS exposed_devices
FROM (SELECT unnest([1, 2, 3, 4]) AS decimals) LEFT JOIN visits USING (decimals) GROUP BY decimals

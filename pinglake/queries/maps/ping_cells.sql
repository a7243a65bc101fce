-- Each ping with a usable position, numbered, with its cell at each precision.
WITH located AS (SELECT *, row_number() OVER () AS row_no FROM {{decimal_pings}} WHERE located)
SELECT row_no, device_id, event_date, event_hour, intersection_id, incident_type, unnest([1, 2, 3, 4]) AS decimals,
       unnest([round(lat_written * s)::INT FOR s IN [10, 100, 1000, 10000]]) AS cell_y,
       unnest([round(lon_written * s)::INT FOR s IN [10, 100, 1000, 10000]]) AS cell_x
FROM located

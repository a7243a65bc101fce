SELECT decimals, cell_y, cell_x, count(*) AS ping_count, count(incident_type) AS incident_count,
       count(DISTINCT device_id) AS device_count
FROM {{ping_cells}} WHERE decimals <= 3 GROUP BY ALL

WITH cells AS MATERIALIZED (
    SELECT * FROM {{ping_cells}} WHERE device_id IS NOT NULL AND event_date IS NOT NULL
), fine AS (
    SELECT * FROM cells WHERE decimals = 3
    QUALIFY count(DISTINCT device_id) OVER (PARTITION BY event_date, cell_y, cell_x) >= 5
), medium AS (
    SELECT * FROM cells ANTI JOIN fine USING (row_no) WHERE decimals = 2
    QUALIFY count(DISTINCT device_id) OVER (PARTITION BY event_date, cell_y, cell_x) >= 5
), coarse AS (
    SELECT * FROM cells ANTI JOIN fine USING (row_no) ANTI JOIN medium USING (row_no) WHERE decimals = 1
    QUALIFY count(DISTINCT device_id) OVER (PARTITION BY event_date, cell_y, cell_x) >= 5
)
SELECT event_date, decimals, cell_y, cell_x, count(*) AS ping_count, count(DISTINCT device_id) AS device_count
FROM (FROM fine UNION ALL FROM medium UNION ALL FROM coarse) GROUP BY ALL

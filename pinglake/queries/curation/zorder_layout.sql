WITH cells AS (
    SELECT CASE WHEN located THEN (round(lat_written, 3) * 1000)::INT + 90000 END AS y,
           CASE WHEN located THEN (round(lon_written, 3) * 1000)::INT + 180000 END AS x, count(*) AS ping_count
    FROM {{decimal_pings}} GROUP BY ALL
)
SELECT list_sum([((x >> i) % 2 + (y >> i) % 2 * 2) << (2 * i) FOR i IN range(19)])::BIGINT AS z_value, y, x, ping_count
FROM cells

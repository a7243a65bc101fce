WITH RECURSIVE dense AS (
    SELECT cell_y AS y, cell_x AS x, count(*) AS n FROM {{ping_cells}} WHERE decimals = 3 GROUP BY ALL HAVING n >= 5
), links AS (
    SELECT a.y, a.x, b.y AS to_y, b.x AS to_x
    FROM dense a JOIN dense b ON b.y BETWEEN a.y - 2 AND a.y + 2 AND b.x BETWEEN a.x - 2 AND a.x + 2
), reach AS (
    -- Only a cell with no smaller neighbour can be a hotspot's anchor.
    SELECT [y, x] AS origin, y, x FROM links GROUP BY y, x HAVING min([to_y, to_x]) = [y, x]
    UNION
    SELECT origin, to_y, to_x FROM reach JOIN links USING (y, x)
)
SELECT anchor[1] AS anchor_y, anchor[2] AS anchor_x, count(*) AS cell_count, sum(n)::BIGINT AS ping_count,
       sum(y * n) / sum(n) / 1000 AS centroid_lat, sum(x * n) / sum(n) / 1000 AS centroid_lon
FROM (SELECT y, x, min(origin) AS anchor FROM reach GROUP BY ALL) JOIN dense USING (y, x)
GROUP BY anchor

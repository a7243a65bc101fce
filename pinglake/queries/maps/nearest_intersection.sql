WITH strays AS (
    SELECT * FROM pings ANTI JOIN intersections USING (intersection_id)
), measured AS (
    SELECT p.lat, p.lon, i.intersection_id AS nearest_id, 2 * 6371000 * asin(sqrt(least(1,
               sin(radians(i.lat - p.lat) / 2) ^ 2
               + cos(radians(p.lat)) * cos(radians(i.lat)) * sin(radians(i.lon - p.lon) / 2) ^ 2
           ))) AS distance_m
    FROM (SELECT DISTINCT lat, lon FROM strays WHERE abs(lat) <= 90 AND abs(lon) <= 180) p
    JOIN (SELECT * FROM intersections WHERE abs(lat) <= 90 AND abs(lon) <= 180) i ON i.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01
), nearest AS (
    SELECT * FROM measured WHERE distance_m <= 100
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_m, nearest_id) = 1
)
SELECT ping_id, event_ts, intersection_id, nearest_id, distance_m FROM strays LEFT JOIN nearest USING (lat, lon)

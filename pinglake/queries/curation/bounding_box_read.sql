WITH boxes(box_name, south, north, west, east) AS (
    VALUES ('block', 41.0, 41.001, -110.0, -109.998), ('town', 40.95, 41.05, -110.05, -109.95),
           ('corridor', 40.9, 41.2, -104.5, -97.5)
)
SELECT box_name, intersection_id, count(*) AS ping_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM {{curated_pings}} JOIN boxes ON lat BETWEEN south AND north AND lon BETWEEN west AND east
GROUP BY ALL

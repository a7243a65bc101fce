SELECT sky, control_type, count(*) AS ping_count, count(incident_type) AS incident_count,
       count(incident_type) / count(*) AS incident_rate
FROM {{pings_with_weather}} LEFT JOIN intersections USING (intersection_id) GROUP BY ALL

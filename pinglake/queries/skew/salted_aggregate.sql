SELECT agency, region, count(*) AS ping_count, count(incident_type) AS incident_count,
       count(speed) AS speed_count, sum(speed) AS speed_sum, avg(speed) AS avg_speed
FROM {{ping_speeds}} GROUP BY ALL

SELECT from_id, to_id, count(*) AS move_count, count(DISTINCT device_id) AS device_count, median(duration_s) AS median_seconds
FROM {{device_moves}} GROUP BY ALL

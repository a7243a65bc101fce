-- Each move of a device from one intersection to another.
SELECT device_id, lag(intersection_id) OVER w AS from_id, intersection_id AS to_id,
       (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER w) / 1e6 AS duration_s
FROM (SELECT DISTINCT device_id, event_ts, intersection_id FROM pings
      WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND intersection_id != '')
WINDOW w AS (PARTITION BY device_id ORDER BY event_ts, intersection_id)
QUALIFY from_id != to_id AND duration_s <= 600

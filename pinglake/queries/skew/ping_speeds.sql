-- The pings with their speed if it is known.
SELECT *, CASE WHEN speed_kmh >= 0 AND isfinite(speed_kmh) THEN speed_kmh END AS speed FROM {{decimal_pings}}

SELECT feed_key, sum(copies)::BIGINT AS rows_before,
       CASE WHEN min(copies) > 1 THEN count(*) ELSE rows_before END AS rows_after, min(copies) > 1 AS repaired
FROM (SELECT *, count(*) AS copies FROM {{curated_pings}} GROUP BY ALL)
GROUP BY feed_key

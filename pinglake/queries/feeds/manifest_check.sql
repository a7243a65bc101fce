SELECT split_part(manifest_key, '/', 1) AS agency, status, count(*) AS manifest_count FROM {{manifest_scan}} GROUP BY ALL

-- The earliest request for each archive.
SELECT * FROM {{resolved_requests}}
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY requested_at, request_id) = 1

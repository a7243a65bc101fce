-- The verdict on each archive's earliest request.
SELECT v.*, r.requested_at, r.bucket FROM {{checksum_validate}} v JOIN {{first_requests}} r USING (request_id)

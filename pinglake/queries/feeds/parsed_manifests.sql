-- Every landed object read as if it were a manifest. Of a repeated field the last counts.
WITH texts AS (
    SELECT object_key, octet_length(content) AS size_bytes, try(decode(content)) AS body FROM landing_objects
), documents AS (
    SELECT *, CASE WHEN size_bytes <= 1048576 AND json_valid(body) THEN body::JSON END AS doc FROM texts
), listed AS (
    SELECT *, list_reverse(json_keys(doc)) AS names, list_reverse(json_extract(doc, '$.*')) AS vals FROM documents
), fields AS (
    SELECT *, vals[list_position(names, 'md5')] AS digest, vals[list_position(names, 'sourceAgency')] AS agency,
           vals[list_position(names, 'recordCount')] AS records
    FROM listed
)
SELECT object_key AS manifest_key, size_bytes,
       CASE WHEN size_bytes > 1048576 THEN 'too_large'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
            WHEN json_type(digest) IS DISTINCT FROM 'VARCHAR' OR (digest ->> '$') = '' THEN 'missing_md5'
            WHEN NOT regexp_full_match(lower(digest ->> '$'), '[0-9a-f]{32}') THEN 'md5_not_hex'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN lower(digest ->> '$') END AS md5,
       CASE WHEN json_type(agency) = 'VARCHAR' THEN agency ->> '$' END AS source_agency,
       CASE WHEN json_type(records) IN ('BIGINT', 'UBIGINT') THEN try_cast(records ->> '$' AS BIGINT) END AS record_count
FROM fields

SELECT id, len(errors) = 0 AS is_valid, errors, warnings,
       CASE WHEN len(errors) > 0
            THEN '["' || array_to_string(errors, '", "') || '"]' END AS errors_json
FROM (
    SELECT id,
           list_filter([
               CASE WHEN regexp_full_match(coalesce(token_id, ''), '[\pZ\t-\r\x85]*')
                    THEN 'Missing or empty token_id'
                    WHEN length(token_id) > 500 THEN 'Token ID exceeds maximum length (500)' END,
               CASE WHEN length(did) > 1000 THEN 'DID exceeds maximum length (1000)' END,
               CASE WHEN ipfs_fetched AND length(ipfs_data) > 50000
                    THEN 'IPFS data exceeds size limit (50KB)' END,
               CASE WHEN entry_path IS NULL THEN 'Invalid or missing database path' END
           ], lambda e: e IS NOT NULL) AS errors,
           list_filter([
               CASE WHEN length(did) BETWEEN 1 AND 9 THEN 'DID is unusually short' END,
               CASE WHEN token_status NOT IN ('', 'ACTIVE', 'INACTIVE', 'PENDING', 'REVOKED')
                    THEN 'Unknown token status: ' || token_status END,
               CASE WHEN ipfs_fetched AND length(ipfs_data) BETWEEN 1 AND 9
                    THEN 'IPFS data is unusually small' END
           ], lambda w: w IS NOT NULL) AS warnings
    FROM token_records LEFT JOIN fs_entries ON entry_path = db_path
)

-- uses: enrich_source_rows
SELECT *, nullif(list_filter([
    CASE WHEN token_id IS NULL THEN 'Missing or empty token_id' END,
    CASE WHEN length(token_id) > 500 THEN 'Token ID exceeds maximum length (500)' END,
    CASE WHEN length(did) > 1000 THEN 'DID exceeds maximum length (1000)' END,
    CASE WHEN length(ipfs_data) > 50000 THEN 'IPFS data exceeds size limit (50KB)' END
], lambda e: e IS NOT NULL), []) AS validation_errors
FROM enrich_source_rows

-- uses: clean_source_rows, nearest_stores, resolve_fetch_attempts
SELECT c.*, s.ipfs_path, o.ipfs_data, coalesce(o.ipfs_fetched, false) AS ipfs_fetched,
       CASE WHEN s.ipfs_path IS NULL THEN 'No IPFS path found'
            WHEN c.token_id IS NULL THEN NULL
            WHEN o.token_id IS NULL THEN 'Unknown error'
            ELSE o.ipfs_error END AS ipfs_error
FROM clean_source_rows c
LEFT JOIN nearest_stores s ON s.db_path = c.db_path
LEFT JOIN resolve_fetch_attempts o ON o.ipfs_path = s.ipfs_path AND o.token_id = c.token_id

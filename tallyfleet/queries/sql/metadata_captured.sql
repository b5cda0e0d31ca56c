-- The table `before_capture` after the token ids and owners of `captured_rows` were merged.
WITH captured AS (
    SELECT coalesce(token_id, 'c not found') AS token_key, coalesce(did, 'c not found') AS did,
           source_ip, node_name, db_path, db_last_modified
    FROM captured_rows
    QUALIFY row_number() OVER (
        PARTITION BY token_key, source_ip, node_name ORDER BY db_path DESC, row_id DESC) = 1
)
SELECT id AS old_id, coalesce(c.source_ip, r.source_ip) AS source_ip,
       coalesce(c.node_name, r.node_name) AS node_name, coalesce(c.did, r.did) AS did,
       coalesce(token_key, r.token_id) AS token_id, created_at, updated_at,
       CASE WHEN token_key IS NULL OR r.ipfs_fetched THEN r.token_status
            ELSE 'essential_only' END AS token_status,
       parent_token_id, token_value, ipfs_data,
       CASE WHEN r.source_ip IS NULL THEN false ELSE r.ipfs_fetched END AS ipfs_fetched,
       CASE WHEN token_key IS NULL OR r.ipfs_fetched THEN r.ipfs_error
            ELSE coalesce(r.ipfs_error, 'essential_capture_only') END AS ipfs_error,
       coalesce(c.db_path, r.db_path) AS db_path, ipfs_path,
       coalesce(c.db_last_modified, r.db_last_modified) AS db_last_modified,
       CASE WHEN token_key IS NULL THEN r.synced_at
            ELSE TIMESTAMPTZ '2025-03-31 09:30:00+00' END AS synced_at,
       validation_errors
FROM before_capture r FULL JOIN captured c
    ON token_key = r.token_id AND c.source_ip = r.source_ip AND c.node_name = r.node_name

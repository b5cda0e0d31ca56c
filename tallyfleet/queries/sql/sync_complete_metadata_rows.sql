-- uses: prepared_rows
WITH winners AS (
    SELECT * FROM prepared_rows
    QUALIFY row_number() OVER (
        PARTITION BY token_id, source_ip, node_name
        ORDER BY updated_at DESC NULLS LAST, db_path, row_id) = 1
), stubs AS (
    SELECT id, synced_at, token_id, source_ip, node_name FROM token_records
    WHERE token_status = 'essential_only' AND updated_at IS NULL AND ipfs_path IS NULL
      AND ipfs_fetched IS NOT TRUE
), filled AS (
    SELECT * EXCLUDE (row_id), 'completed' AS outcome
    FROM stubs JOIN winners USING (token_id, source_ip, node_name)
)
SELECT *, CASE WHEN id IN (SELECT id FROM stubs) THEN 'no_source' ELSE 'not_stub' END AS outcome
FROM token_records ANTI JOIN filled USING (id)
UNION ALL BY NAME
SELECT * FROM filled

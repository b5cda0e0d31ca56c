-- uses: source_files
SELECT *, verdict IN ('new', 'changed') AS needs_sync
FROM (
    SELECT coalesce(s.db_path, p.db_path) AS db_path, source_ip, node_name, modified_at,
           last_modified,
           CASE WHEN s.db_path IS NULL THEN 'vanished'
                WHEN p.db_path IS NULL THEN 'new'
                WHEN modified_at > last_modified THEN 'changed'
                ELSE 'current' END AS verdict
    FROM source_files s FULL JOIN processed_dbs p ON s.db_path = p.db_path
)

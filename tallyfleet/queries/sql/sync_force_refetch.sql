-- uses: resolve_fetch_attempts
SELECT id, unnest(after), after IS DISTINCT FROM before AS changed
FROM (
    SELECT id, struct_pack(r.ipfs_data, r.ipfs_fetched, r.ipfs_error) AS before,
           CASE WHEN o.token_id IS NULL THEN before
                ELSE struct_pack(o.ipfs_data, o.ipfs_fetched, o.ipfs_error) END AS after
    FROM token_records r
    LEFT JOIN resolve_fetch_attempts o ON o.ipfs_path = r.ipfs_path AND o.token_id = r.token_id
)

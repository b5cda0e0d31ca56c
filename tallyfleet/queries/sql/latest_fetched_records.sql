SELECT id, node_name, token_id, ipfs_data, synced_at FROM token_records
WHERE ipfs_fetched ORDER BY synced_at DESC NULLS LAST, id DESC LIMIT 100

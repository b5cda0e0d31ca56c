SELECT id, node_name, token_id, ipfs_error FROM token_records WHERE NOT ipfs_fetched

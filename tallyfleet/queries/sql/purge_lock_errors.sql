SELECT * FROM token_records WHERE NOT contains(coalesce(ipfs_error, ''), 'repo.lock')

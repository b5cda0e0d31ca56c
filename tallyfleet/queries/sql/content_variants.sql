SELECT token_id, ipfs_data, count(*) AS record_count, max(synced_at) AS last_synced,
       count(*) > sum(count(*)) OVER (PARTITION BY token_id) / 2 AS is_majority
FROM token_records WHERE ipfs_fetched AND token_id IS NOT NULL AND ipfs_data IS NOT NULL
GROUP BY token_id, ipfs_data
QUALIFY count(*) OVER (PARTITION BY token_id) > 1

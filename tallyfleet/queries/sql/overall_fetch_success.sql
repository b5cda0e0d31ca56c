SELECT count(*) AS total_tokens,
       count(*) FILTER (ipfs_fetched) AS ipfs_success,
       count(*) FILTER (NOT ipfs_fetched) AS ipfs_failed,
       (20000 * ipfs_success + total_tokens) // nullif(2 * total_tokens, 0) / 100
           AS success_rate_pct
FROM token_records

SELECT node_name, count(*) AS total_tokens,
       count(*) FILTER (ipfs_fetched) AS ipfs_success,
       count(*) FILTER (NOT ipfs_fetched) AS ipfs_failed,
       (20000 * ipfs_success + total_tokens) // (2 * total_tokens) / 100 AS health_pct
FROM token_records GROUP BY node_name

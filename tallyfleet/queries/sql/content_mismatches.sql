SELECT token_id, count(DISTINCT node_name) AS node_count,
       count(DISTINCT ipfs_data) AS content_count, list_sort(list(DISTINCT node_name)) AS nodes
FROM token_records WHERE token_id IS NOT NULL AND ipfs_fetched
GROUP BY token_id HAVING content_count > 1

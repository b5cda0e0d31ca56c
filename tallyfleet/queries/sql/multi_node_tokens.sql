SELECT token_id, count(DISTINCT node_name) AS node_count,
       list_sort(list(DISTINCT node_name)) AS nodes,
       list_sort(list(DISTINCT ipfs_data), 'ASC', 'NULLS LAST') AS ipfs_results
FROM token_records WHERE token_id IS NOT NULL GROUP BY token_id HAVING node_count > 1

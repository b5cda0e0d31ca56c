-- uses: multi_node_tokens, content_mismatches
SELECT token_id, source_ip, node_name, ipfs_data, count(*) AS record_count,
       count(*) FILTER (ipfs_fetched) AS fetched_count,
       count(DISTINCT node_name) OVER (PARTITION BY token_id) AS node_count,
       token_id IN (SELECT token_id FROM content_mismatches) AS is_mismatch
FROM token_records
WHERE token_id IN (
    SELECT token_id FROM multi_node_tokens UNION SELECT token_id FROM content_mismatches)
GROUP BY token_id, source_ip, node_name, ipfs_data

SELECT token_id, source_ip, node_name, count(*) AS duplicate_count
FROM token_records GROUP BY ALL HAVING duplicate_count > 1

SELECT token_id, count(token_id) AS record_count
FROM token_records GROUP BY token_id HAVING record_count > 1

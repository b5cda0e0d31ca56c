SELECT * FROM token_info ORDER BY last_updated DESC NULLS LAST, token_id LIMIT 100

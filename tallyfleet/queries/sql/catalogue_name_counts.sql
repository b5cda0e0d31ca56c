SELECT token_name, count(*) AS token_count FROM token_info GROUP BY ALL

SELECT 'all' AS grouped_by, 'all' AS origin, count(*) AS record_count FROM token_records
UNION ALL SELECT 'machine', source_ip, count(*) FROM token_records GROUP BY source_ip
UNION ALL SELECT 'database', db_path, count(*) FROM token_records GROUP BY db_path

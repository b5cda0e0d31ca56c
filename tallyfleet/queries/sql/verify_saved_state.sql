SELECT db_path, expected_modified, date_trunc('second', last_modified) AS saved_modified,
       (epoch_us(saved_modified) - epoch_us(expected_modified)) / 1e6 AS gap_seconds,
       CASE WHEN last_modified IS NULL THEN 'missing'
            WHEN abs(gap_seconds) < 1 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM (SELECT db_path, max(db_last_modified) AS expected_modified FROM batch_results GROUP BY ALL)
LEFT JOIN processed_dbs USING (db_path)

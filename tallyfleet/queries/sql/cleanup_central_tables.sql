-- uses: dedup_keep_latest
SELECT 'Current State' AS stage, count(*) AS total_rows,
       count(DISTINCT token_id) AS unique_token_ids,
       total_rows - unique_token_ids AS duplicate_rows,
       total_rows - (SELECT count(*) FROM dedup_keep_latest) AS excess_rows,
       (SELECT count(*) FROM processed_dbs) AS state_rows,
       (SELECT count(*) FROM sync_sessions) AS session_rows
FROM token_records
UNION ALL
SELECT 'After Cleanup', count(*) AS kept, count(DISTINCT token_id) AS ids, kept - ids, 0, 0,
       (SELECT count(*) FROM sync_sessions
        WHERE coalesce(status, '') NOT IN ('INTERRUPTED', 'FAILED'))
FROM dedup_keep_latest

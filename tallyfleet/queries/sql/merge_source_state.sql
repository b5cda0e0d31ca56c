WITH last_runs AS (
    SELECT db_path, max(db_last_modified) AS last_modified, max(finished_at) AS last_processed,
           sum(if(insert_errors = 0, token_count, 0))::BIGINT AS record_count,
           sum(if(insert_errors = 0, fetched_count, 0))::BIGINT AS ipfs_success_count,
           record_count - ipfs_success_count AS ipfs_fail_count,
           sum(if(insert_errors = 0, coalesce(invalid_count, 0), 0))::BIGINT
               AS validation_error_count,
           (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6
               AS processing_duration_seconds
    FROM (SELECT DISTINCT * FROM batch_results)
    GROUP BY session_id, db_path HAVING bool_or(batch_no = total_batches)
    QUALIFY row_number() OVER (
        PARTITION BY db_path ORDER BY max(finished_at) DESC, session_id DESC) = 1
)
SELECT * FROM last_runs
UNION ALL SELECT * FROM processed_dbs WHERE db_path NOT IN (SELECT db_path FROM last_runs)

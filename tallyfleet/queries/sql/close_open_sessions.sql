-- uses: source_run_summary
SELECT session_id,
       CASE WHEN count(DISTINCT db_path)
                 = count(DISTINCT db_path) FILTER (batch_no = total_batches) THEN 'COMPLETED'
            WHEN bool_or(error_type = 'system') THEN 'FAILED'
            ELSE 'INTERRUPTED' END AS status,
       max(finished_at) AS end_time,
       count(DISTINCT db_path) FILTER (succeeded) AS total_databases_processed,
       sum(token_count)::BIGINT AS total_records_processed,
       sum(fetched_count)::BIGINT AS total_ipfs_success,
       total_records_processed - total_ipfs_success AS total_ipfs_failures,
       total_records_processed - sum(insert_errors)::BIGINT AS total_sql_inserts,
       sum(insert_errors)::BIGINT AS total_sql_errors,
       sum(coalesce(invalid_count, 0))::BIGINT AS total_validation_errors,
       coalesce(list_reverse((
           list(error_message ORDER BY finished_at DESC, db_path DESC, batch_no DESC)
               FILTER (error_message IS NOT NULL))[1:10]), []) AS last_errors
FROM (SELECT DISTINCT * FROM batch_results) JOIN source_run_summary USING (session_id, db_path)
WHERE session_id IN (SELECT session_id FROM sync_sessions WHERE status = 'RUNNING')
GROUP BY session_id

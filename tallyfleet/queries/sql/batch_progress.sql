SELECT * EXCLUDE (token_count, total_batches),
       CASE WHEN processed_rows > 0 AND elapsed_seconds > 0 THEN processed_rows / elapsed_seconds
            WHEN batch_seconds > 0 THEN token_count / batch_seconds
            ELSE 0 END AS avg_rate,
       (total_batches - batch_no::BIGINT) * greatest(batch_seconds, 0) / 60 + 0 AS eta_minutes
FROM (
    SELECT session_id, db_path, batch_no, token_count, total_batches,
           sum(if(insert_errors = 0, token_count, 0)) OVER run::BIGINT AS processed_rows,
           100 * batch_no::BIGINT / nullif(total_batches, 0) AS progress_pct,
           (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS batch_seconds,
           (epoch_us(finished_at) - epoch_us(first_value(started_at) OVER run)) / 1e6
               AS elapsed_seconds
    FROM (SELECT DISTINCT * FROM batch_results)
    WINDOW run AS (PARTITION BY session_id, db_path ORDER BY batch_no)
)

SELECT session_id, db_path, max(total_batches) AS planned_batches, count(*) AS reported_batches,
       count(*) FILTER (insert_errors = 0) AS good_batches,
       sum(if(insert_errors = 0, token_count, 0))::BIGINT AS processed_rows,
       sum(if(insert_errors = 0, fetched_count, 0))::BIGINT AS ipfs_success,
       processed_rows - ipfs_success AS ipfs_failed,
       if(planned_batches > 0, 100 * good_batches / planned_batches, 0) AS success_rate,
       success_rate >= 80 AS succeeded
FROM (SELECT DISTINCT * FROM batch_results) GROUP BY session_id, db_path

SELECT session_id, db_path, sum(token_count) FILTER (insert_errors = 0)::BIGINT AS records,
       100 * sum(fetched_count) FILTER (insert_errors = 0) / records AS ipfs_success_rate,
       max(finished_at) AS completed_at,
       (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6 AS duration_seconds
FROM (SELECT DISTINCT * FROM batch_results)
GROUP BY session_id, db_path HAVING count(*) >= max(total_batches) AND records >= 1000

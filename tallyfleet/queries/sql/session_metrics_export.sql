SELECT session_id, coalesce(total_records_processed, 0)::BIGINT AS records,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
       records / greatest(duration_seconds, 1) AS records_per_second,
       100 * coalesce(total_ipfs_success, 0)::BIGINT / greatest(records, 1) AS ipfs_success_rate,
       100 * (records - coalesce(total_sql_errors, 0)) / greatest(records, 1) AS sql_success_rate
FROM sync_sessions

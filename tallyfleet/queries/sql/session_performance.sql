SELECT session_id, start_time, end_time, total_records_processed,
       total_records_processed // nullif(
           floor(epoch(end_time))::BIGINT - floor(epoch(start_time))::BIGINT, 0
       ) AS records_per_second,
       100 * total_ipfs_success::BIGINT / nullif(total_records_processed, 0) AS ipfs_success_rate,
       status
FROM sync_sessions

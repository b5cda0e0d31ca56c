SELECT session_id, source_ip, start_time, total_records_processed,
       (epoch(TIMESTAMPTZ '2025-03-31 09:30:00+00') - floor(epoch(start_time)))::BIGINT
           AS running_seconds,
       total_records_processed // nullif(running_seconds, 0) AS current_rate
FROM sync_sessions WHERE status = 'RUNNING'

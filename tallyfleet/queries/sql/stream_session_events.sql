-- uses: session_metrics_export, session_error_breakdown
SELECT session_id, 'completed' AS event, source_ip, end_time AS event_at, records,
       coalesce(total_databases_processed, 0)::BIGINT AS databases, duration_seconds,
       records_per_second, ipfs_success_rate, sql_success_rate,
       session_id IN (SELECT session_id FROM session_error_breakdown) AS had_errors
FROM sync_sessions JOIN session_metrics_export USING (session_id) WHERE status = 'COMPLETED'
UNION ALL BY NAME
SELECT session_id, lower(status) AS event, source_ip, end_time AS event_at,
       coalesce(total_records_processed, 0) AS records
FROM sync_sessions WHERE status IN ('INTERRUPTED', 'FAILED')
UNION ALL BY NAME
SELECT session_id, 'started' AS event, source_ip, start_time AS event_at FROM sync_sessions

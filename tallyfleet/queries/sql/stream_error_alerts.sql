SELECT DISTINCT session_id, db_path, batch_no, source_ip, finished_at, error_type,
       CASE WHEN length(error_message) > 500 THEN left(error_message, 500) || '...'
            ELSE error_message END AS message
FROM batch_results LEFT JOIN sync_sessions USING (session_id)
WHERE error_type IN ('database', 'system', 'connection')

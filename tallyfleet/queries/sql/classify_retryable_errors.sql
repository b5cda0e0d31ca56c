SELECT DISTINCT session_id, db_path, batch_no, error_type, error_message,
       len(list_filter([
           'communication link failure', 'connection timeout', 'connection reset',
           'connection closed', 'server unavailable', 'connection broken', 'operation timed out',
           'network error', 'tcp provider', 'named pipe provider',
           'connection was forcibly closed', 'timeout expired', 'connection pool exhausted',
           'server is busy', 'resource limit exceeded'
       ], lambda phrase: contains(lower(error_message), phrase))) > 0 AS is_retryable
FROM batch_results WHERE error_message IS NOT NULL

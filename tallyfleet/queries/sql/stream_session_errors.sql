SELECT * FROM (
    SELECT session_id,
           row_number() OVER (
               PARTITION BY session_id ORDER BY finished_at, db_path, batch_no
           )::INTEGER AS error_no,
           finished_at, db_path, batch_no, error_type, error_message,
           error_type IN ('database', 'system', 'connection') AS needs_alert
    FROM (SELECT DISTINCT * FROM batch_results WHERE error_type IS NOT NULL)
)
WHERE error_no <= 1000
QUALIFY error_no > max(error_no) OVER (PARTITION BY session_id) - 10

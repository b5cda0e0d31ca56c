-- uses: log_error_timeline
SELECT source_ip, correlation_id, count(*) AS error_count, min(logged_at) AS first_at,
       max(logged_at) AS last_at,
       list(struct_pack(logged_at, log_level, component, operation, message)
            ORDER BY log_path, line_no) AS chain
FROM log_error_timeline WHERE correlation_id IS NOT NULL GROUP BY source_ip, correlation_id

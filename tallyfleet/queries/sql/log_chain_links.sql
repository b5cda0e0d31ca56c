-- uses: log_error_timeline
SELECT * EXCLUDE (stack_trace),
       row_number() OVER (PARTITION BY source_ip, correlation_id ORDER BY log_path, line_no)
           AS link_no
FROM log_error_timeline WHERE correlation_id IS NOT NULL

-- uses: read_log_lines
SELECT log_path, line_no, source_ip, line_text FROM read_log_lines WHERE log_kind = 'errors'
QUALIFY row_number() OVER (PARTITION BY log_path ORDER BY line_no DESC) <= 5

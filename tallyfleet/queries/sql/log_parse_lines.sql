-- uses: read_log_lines
SELECT * EXCLUDE (line_text, log_kind) FROM read_log_lines

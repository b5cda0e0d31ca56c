-- uses: read_log_lines
SELECT log_path, line_no, source_ip, line_text
FROM (
    SELECT * FROM read_log_lines WHERE log_kind = 'main'
    QUALIFY row_number() OVER (PARTITION BY log_path ORDER BY line_no DESC) <= 50
)
WHERE regexp_matches(line_text, '(?s)Progress:|COMPLETED|ERROR|Database.*completed|Started|IPFS')
QUALIFY row_number() OVER (PARTITION BY log_path ORDER BY line_no DESC) <= 10

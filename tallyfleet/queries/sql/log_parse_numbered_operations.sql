-- uses: read_log_lines
SELECT log_path, line_no, source_ip, logged_at, log_level, nullif(found.c, '') AS component,
       nullif(found.o, '') AS operation, nullif(found.i, '') AS correlation_id, message
FROM (
    SELECT *, regexp_extract(line_text, '- ([A-Z]+):(\w+) \[([^\]]+)\]', ['c', 'o', 'i']) AS found
    FROM read_log_lines
)

-- uses: read_log_lines
WITH lines AS (SELECT * FROM read_log_lines WHERE log_kind = 'errors'),
entries AS (
    SELECT *, lead(line_no) OVER (PARTITION BY log_path ORDER BY line_no) AS next_entry
    FROM lines WHERE log_level IS NOT NULL
), trace_lines AS (
    SELECT e.log_path, e.line_no, t.line_no AS trace_no, t.line_text
    FROM entries e JOIN lines t ON t.log_path = e.log_path AND t.line_no > e.line_no
        AND t.line_no < coalesce(e.next_entry, 9223372036854775807)
    QUALIFY bool_or(contains(t.line_text, 'Stack Trace:'))
        OVER (PARTITION BY e.log_path, e.line_no ORDER BY t.line_no)
), traces AS (
    SELECT log_path, line_no, string_agg(line_text, chr(10) ORDER BY trace_no) AS trace
    FROM trace_lines GROUP BY log_path, line_no
)
SELECT log_path, line_no, source_ip, logged_at, log_level, component, operation, correlation_id,
       message, coalesce(trace, '') AS stack_trace
FROM entries LEFT JOIN traces USING (log_path, line_no)
WHERE log_level IN ('ERROR', 'CRITICAL')
    AND (logged_at IS NULL OR logged_at >= TIMESTAMPTZ '2025-03-30 09:30:00+00')

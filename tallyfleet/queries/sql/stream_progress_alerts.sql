-- uses: log_facts
WITH RECURSIVE progress AS MATERIALIZED (
    SELECT log_path, line_no, source_ip, logged_at, progress_pct, record_count, rate
    FROM log_facts WHERE fact_kind = 'progress' AND logged_at IS NOT NULL
), sent AS (
    SELECT log_path, min(line_no) AS line_no, arg_min(logged_at, line_no) AS sent_at
    FROM progress GROUP BY log_path
    UNION ALL
    SELECT p.log_path, min(p.line_no), arg_min(p.logged_at, p.line_no)
    FROM sent s JOIN progress p ON p.log_path = s.log_path AND p.line_no > s.line_no
        AND epoch(p.logged_at) >= epoch(s.sent_at) + 300
    GROUP BY p.log_path
)
SELECT * FROM progress SEMI JOIN sent USING (log_path, line_no)

-- uses: read_log_lines
WITH named AS (
    SELECT *, regexp_extract(log_path, '(?s)^(.*/|)sync_[a-z]+_([^/]*)$', ['folder', 'day']) AS pair
    FROM read_log_lines
), error_logs AS (
    SELECT pair, count(*) AS lines FROM named WHERE log_kind = 'errors' GROUP BY pair
)
SELECT log_path,
       arg_max(line_text, line_no) FILTER (contains(line_text, 'Progress:')) AS latest_progress,
       last(logged_at ORDER BY line_no) FILTER (contains(line_text, 'Started sync session'))
           AS session_started,
       nullif(regexp_extract(arg_max(line_text, line_no) FILTER (contains(line_text, 'Rate:')),
                             '[0-9]*\.[0-9]*/sec'), '') AS latest_rate,
       count(*) FILTER (line_text LIKE '%Database%processing completed%') AS databases_completed,
       coalesce(any_value(lines), 0) AS error_lines
FROM named LEFT JOIN error_logs USING (pair) WHERE log_kind = 'main' GROUP BY log_path

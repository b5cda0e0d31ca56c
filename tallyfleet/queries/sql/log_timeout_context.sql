-- uses: read_log_lines
WITH shown AS (
    SELECT *, contains(line_text, 'timeout') AS is_hit, row_number() OVER in_file AS place
    FROM read_log_lines WHERE log_kind = 'errors'
    WINDOW in_file AS (PARTITION BY log_path ORDER BY line_no)
    QUALIFY bool_or(is_hit) OVER (in_file ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
), spaced AS (
    SELECT *, place - row_number() OVER (PARTITION BY log_path ORDER BY line_no) AS skipped
    FROM shown
)
SELECT log_path, line_no,
       dense_rank() OVER (PARTITION BY log_path ORDER BY skipped)::INTEGER AS passage_no,
       is_hit, line_text
FROM spaced

-- uses: read_log_lines
WITH operation_lines AS (
    SELECT log_path, line_no, logged_at, unnest(regexp_extract(line_text,
               '- ([A-Z]+):(\w+) \[([^\]]+)\] - (Starting|Completed|Failed) ',
               ['component', 'operation', 'correlation_id', 'verb']))
    FROM read_log_lines WHERE log_kind = 'main'
), starts AS (
    SELECT * FROM operation_lines WHERE verb = 'Starting'
    QUALIFY row_number() OVER (
        PARTITION BY log_path, component, operation, correlation_id ORDER BY line_no) = 1
)
SELECT s.log_path, s.component, s.operation, s.correlation_id,
       coalesce(lower(e.verb), 'unfinished') AS outcome,
       s.logged_at AS started_at, e.logged_at AS ended_at,
       (epoch(e.logged_at) - epoch(s.logged_at))::BIGINT AS duration_seconds
FROM starts s LEFT JOIN (SELECT * FROM operation_lines WHERE verb IN ('Completed', 'Failed')) e
    ON e.log_path = s.log_path AND e.component = s.component AND e.operation = s.operation
    AND e.correlation_id = s.correlation_id AND e.line_no > s.line_no
QUALIFY row_number() OVER (PARTITION BY s.log_path, s.line_no ORDER BY e.line_no) = 1

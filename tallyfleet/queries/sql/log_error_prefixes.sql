-- uses: read_log_lines
SELECT log_path,
       row_number() OVER (PARTITION BY log_path ORDER BY count(*) DESC, prefix DESC)::INTEGER
           AS place,
       prefix, count(*) AS line_count
FROM (
    SELECT log_path, regexp_extract(line_text, '(?s)ERROR.*:') AS prefix
    FROM read_log_lines WHERE log_kind = 'errors'
    QUALIFY count(*) OVER (PARTITION BY log_path) > 10
)
WHERE prefix <> '' GROUP BY log_path, prefix
QUALIFY place <= 3

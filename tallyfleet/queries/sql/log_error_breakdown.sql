-- uses: log_error_timeline
WITH labelled AS (
    SELECT source_ip, seen, unnest(['component', 'message', 'type']) AS dimension,
           unnest([component, left(message, 100),
                   CASE WHEN message ILIKE '%timeout%' THEN 'timeout'
                        WHEN message ILIKE '%connection%' THEN 'connection'
                        WHEN regexp_matches(lower(message), 'permission|access') THEN 'permission'
                        WHEN message ILIKE '%validation%' THEN 'validation'
                        ELSE 'other' END]) AS label
    FROM (SELECT *, row_number() OVER (ORDER BY log_path, line_no) AS seen FROM log_error_timeline)
)
SELECT source_ip, dimension, label, count(*) AS error_count,
       row_number() OVER (
           PARTITION BY source_ip, dimension ORDER BY count(*) DESC, min(seen))::INTEGER AS place
FROM labelled GROUP BY source_ip, dimension, label

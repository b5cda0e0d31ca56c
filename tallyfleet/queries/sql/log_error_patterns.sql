-- uses: read_log_lines
SELECT source_ip,
       CASE WHEN line_text ILIKE '%timeout%' THEN 'timeout'
            WHEN line_text ILIKE '%connection%' THEN 'connection'
            WHEN line_text ILIKE '%validation%' THEN 'validation'
            WHEN line_text ILIKE '%ipfs%' THEN 'ipfs'
            WHEN regexp_matches(lower(line_text), 'database|sql') THEN 'database'
            ELSE 'other' END AS cause,
       count(*) AS line_count
FROM read_log_lines WHERE log_kind = 'main' AND regexp_matches(line_text, ' (ERROR|CRITICAL) ')
GROUP BY ALL

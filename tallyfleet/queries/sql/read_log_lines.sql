SELECT *, regexp_extract(log_path, '(?:^|/)sync_([a-z]+)_[^/]*\.log$', 1) AS log_kind,
       try_strptime(
           regexp_replace(
               regexp_extract(line_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '^0000.*', ''),
           '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS logged_at,
       nullif(regexp_extract(line_text, '- (DEBUG|INFO|WARNING|ERROR|CRITICAL) -', 1), '')
           AS log_level,
       nullif(regexp_extract(line_text, '- ([A-Z]+):[A-Z_]+ \[[^\]]+\]', 1), '') AS component,
       nullif(regexp_extract(line_text, '- [A-Z]+:([A-Z_]+) \[[^\]]+\]', 1), '') AS operation,
       nullif(regexp_extract(line_text, '- [A-Z]+:[A-Z_]+ \[([^\]]+)\]', 1), '') AS correlation_id,
       regexp_replace(substr(line_text, nullif(strpos(line_text, '] - '), 0) + 4),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS message
FROM log_lines WHERE ends_with(log_path, '.log')

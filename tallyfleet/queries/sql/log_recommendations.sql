-- uses: log_summary_report, log_error_timeline
SELECT source_ip, 'low_fetch_success' AS finding,
       'Give the content stores more time, or send them fewer calls at once.' AS advice
FROM log_summary_report WHERE ipfs_success_rate < 90
UNION ALL
SELECT source_ip, 'low_sql_success',
       'Look into this machine''s link to the central database and its rejects.'
FROM log_summary_report WHERE sql_success_rate < 95
UNION ALL
SELECT source_ip, 'many_timeouts',
       'Most trouble here is waiting: check the network or allow longer waits.'
FROM log_error_timeline GROUP BY source_ip
HAVING 10 * count(*) FILTER (message ILIKE '%timeout%') > 3 * count(*)
UNION ALL
SELECT source_ip, 'no_bulk_inserts',
       'Rows are written one by one: find out why batches are not used.'
FROM log_summary_report WHERE bulk_inserts = 0 AND max_records > 10000

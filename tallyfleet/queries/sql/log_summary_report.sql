-- uses: log_facts, log_error_timeline
WITH counted AS (
    SELECT source_ip,
           coalesce(max(record_count) FILTER (fact_kind = 'progress'), 0) AS max_records,
           coalesce(last(rate ORDER BY log_path, line_no) FILTER (fact_kind = 'progress'), 0)
               AS last_rate,
           count(*) FILTER (fact_kind = 'fetch' AND succeeded) AS fetch_ok,
           count(*) FILTER (fact_kind = 'fetch' AND NOT succeeded) AS fetch_failed,
           count(*) FILTER (fact_kind = 'sql' AND succeeded) AS sql_ok,
           count(*) FILTER (fact_kind = 'sql' AND NOT succeeded) AS sql_failed,
           count(*) FILTER (fact_kind = 'validation' AND succeeded) AS validation_passed,
           count(*) FILTER (fact_kind = 'validation' AND NOT succeeded) AS validation_failed,
           count(*) FILTER (fact_kind = 'bulk_insert') AS bulk_inserts
    FROM (SELECT DISTINCT source_ip FROM log_lines) LEFT JOIN log_facts USING (source_ip)
    GROUP BY source_ip
), errors AS (SELECT source_ip, count(*) AS n FROM log_error_timeline GROUP BY source_ip)
SELECT counted.*,
       100 * fetch_ok / greatest(fetch_ok + fetch_failed, 1) AS ipfs_success_rate,
       100 * sql_ok / greatest(sql_ok + sql_failed, 1) AS sql_success_rate,
       100 * validation_passed / greatest(validation_passed + validation_failed, 1)
           AS validation_pass_rate,
       coalesce(n, 0) AS total_errors,
       100 * total_errors / greatest(max_records, 1) AS error_rate
FROM counted LEFT JOIN errors USING (source_ip)

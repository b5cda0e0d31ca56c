-- uses: read_log_lines
WITH matched AS (
    SELECT *,
           regexp_extract(line_text,
               'Progress: ([\d.]+)% \| Records: ([\d,]+) \| Rate: ([\d.]+)/sec',
               ['pct', 'records', 'rate']) AS progress,
           regexp_extract(line_text, 'Bulk insert completed successfully: (\d+) records', 1)
               AS bulk,
           [regexp_extract(line_text, 'IPFS FETCH for token ([^:]+): (SUCCESS|FAILED)',
                           ['subject', 'word']),
            regexp_extract(line_text, 'Database ([^:]+): (SUCCESS|FAILED)', ['subject', 'word']),
            regexp_extract(line_text, 'Validation [^:]+ for token ([^:]+): (PASSED|FAILED)',
                           ['subject', 'word'])] AS outcomes
    FROM read_log_lines
)
SELECT log_kind, log_path, line_no, fact_kind, source_ip, logged_at, outcome.subject,
       outcome.word <> 'FAILED' AS succeeded, NULL::DOUBLE AS progress_pct,
       NULL::BIGINT AS record_count, NULL::DOUBLE AS rate
FROM (
    SELECT *, unnest(['fetch', 'sql', 'validation']) AS fact_kind, unnest(outcomes) AS outcome
    FROM matched
)
WHERE outcome.word <> ''
UNION ALL
SELECT log_kind, log_path, line_no, 'progress', source_ip, logged_at, NULL, NULL,
       try_cast(progress.pct AS DOUBLE) AS share,
       try_cast(replace(progress.records, ',', '') AS BIGINT) AS amount,
       try_cast(progress.rate AS DOUBLE) AS speed
FROM matched WHERE isfinite(share) AND amount IS NOT NULL AND isfinite(speed)
UNION ALL
SELECT log_kind, log_path, line_no, 'bulk_insert', source_ip, logged_at, NULL, NULL, NULL,
       try_cast(bulk AS BIGINT) AS amount, NULL
FROM matched WHERE amount IS NOT NULL

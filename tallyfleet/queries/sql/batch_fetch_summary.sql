-- uses: enrich_source_rows
SELECT db_path, batch_no, max(batch_no) OVER (PARTITION BY db_path) AS total_batches,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS token_count,
       count(*) FILTER (ipfs_fetched) AS fetched_count,
       count(*) FILTER (NOT ipfs_fetched) AS failed_count,
       count(*) FILTER (contains(ipfs_error, 'repo.lock')) AS lock_conflicts,
       100 * fetched_count / token_count AS success_rate
FROM (
    SELECT *,
           ceil(row_number() OVER (PARTITION BY db_path ORDER BY row_id) / 1000)::INTEGER
               AS batch_no
    FROM enrich_source_rows
)
GROUP BY db_path, batch_no

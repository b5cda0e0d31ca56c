-- uses: source_files
SELECT source_ip,
       count(*) FILTER (last_modified IS NULL) AS new_sources,
       count(*) FILTER (modified_at > last_modified) AS changed_sources,
       count(*) FILTER (modified_at <= last_modified) AS current_sources,
       count(*) FILTER (token_columns IS NULL) AS unreadable_sources,
       max((epoch_us(modified_at) - epoch_us(last_modified)) / 1e6)
           FILTER (modified_at > last_modified) AS longest_lag_seconds
FROM source_files LEFT JOIN processed_dbs USING (db_path)
GROUP BY source_ip

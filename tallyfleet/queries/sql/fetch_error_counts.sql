SELECT ipfs_error, count(*) FILTER (NOT ipfs_fetched) AS failed_count,
       count(ipfs_error) FILTER (synced_at > TIMESTAMPTZ '2025-03-30 09:30:00+00') AS last_day_count
FROM token_records GROUP BY ipfs_error HAVING failed_count + last_day_count > 0

SELECT ipfs_path, count(*) AS total_records,
       count(*) FILTER (contains(ipfs_error, 'repo.lock')) AS lock_errors,
       total_records - lock_errors AS remaining_records,
       max(synced_at) FILTER (contains(ipfs_error, 'repo.lock')) AS last_conflict
FROM token_records GROUP BY ipfs_path HAVING lock_errors > 0

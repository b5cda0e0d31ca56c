SELECT node_name, count(*) AS total_records,
       CASE WHEN count(ipfs_fetched) > 0 THEN count(*) FILTER (ipfs_fetched) END AS ipfs_success,
       total_records - ipfs_success AS ipfs_failures,
       count(validation_errors) AS invalid_records
FROM token_records WHERE synced_at > TIMESTAMPTZ '2025-03-30 09:30:00+00' GROUP BY node_name

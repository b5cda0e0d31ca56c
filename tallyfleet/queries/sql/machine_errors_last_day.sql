SELECT source_ip, count(*) AS total_records, count(*) FILTER (ipfs_fetched) AS ipfs_success,
       count(validation_errors) AS invalid_records
FROM token_records WHERE synced_at > TIMESTAMPTZ '2025-03-30 09:30:00+00' GROUP BY source_ip

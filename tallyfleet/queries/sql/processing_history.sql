SELECT db_path, record_count, ipfs_success_count, ipfs_fail_count,
       sign(ipfs_success_count) * sign(record_count) * (
           (20000 * abs(ipfs_success_count::BIGINT) + abs(record_count::BIGINT))
           // nullif(2 * abs(record_count::BIGINT), 0)) / 100 AS success_rate,
       last_processed
FROM processed_dbs

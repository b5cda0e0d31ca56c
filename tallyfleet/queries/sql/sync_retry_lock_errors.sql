-- uses: stored=purge_lock_errors, incoming=changed_rows_in_turn, newest_wins
SELECT r.id, r.source_ip, r.node_name, r.token_id, r.db_path,
       CASE WHEN bool_or(f.ipfs_fetched) THEN 'fetched'
            WHEN bool_or(contains(f.ipfs_error, 'repo.lock')) THEN 'locked'
            WHEN count(f.change) > 0 THEN 'failed'
            ELSE 'gone' END AS outcome
FROM token_records r LEFT JOIN newest_wins f USING (token_id, source_ip, node_name)
WHERE contains(r.ipfs_error, 'repo.lock')
GROUP BY ALL

-- uses: stored=dedup_keep_latest, incoming=all_rows_in_turn, newest_wins
WITH removed AS (
    SELECT source_ip, node_name, count(*) AS n FROM token_records ANTI JOIN stored USING (id)
    GROUP BY ALL
)
SELECT source_ip, node_name, coalesce(any_value(n), 0) AS removed_rows,
       count(*) FILTER (change = 'inserted') AS inserted_rows,
       count(*) FILTER (change = 'updated') AS updated_rows,
       count(*) FILTER (change = 'unchanged') AS unchanged_rows,
       count(*) FILTER (ipfs_fetched) AS fetched_rows, count(DISTINCT token_id) AS unique_tokens
FROM newest_wins LEFT JOIN removed USING (source_ip, node_name)
GROUP BY source_ip, node_name

SELECT node_name, sum(records)::BIGINT AS record_count, count(token_id) AS unique_tokens,
       min(earliest) AS first_sync, max(latest) AS last_sync
FROM (
    SELECT node_name, token_id, count(*) AS records, min(synced_at) AS earliest,
           max(synced_at) AS latest
    FROM token_records GROUP BY ALL
)
GROUP BY node_name

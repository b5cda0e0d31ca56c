SELECT feed_id, len(too_long) = 0 AS appended, too_long, key_existed
FROM (
    SELECT DISTINCT feed_id,
           list_filter([
               CASE WHEN length(source_ip) > 45 THEN 'source_ip' END,
               CASE WHEN length(node_name) > 255 THEN 'node_name' END,
               CASE WHEN length(did) > 1000 THEN 'did' END,
               CASE WHEN length(token_id) > 500 THEN 'token_id' END,
               CASE WHEN length(token_status) > 50 THEN 'token_status' END,
               CASE WHEN length(parent_token_id) > 500 THEN 'parent_token_id' END,
               CASE WHEN length(ipfs_error) > 1000 THEN 'ipfs_error' END,
               CASE WHEN length(db_path) > 500 THEN 'db_path' END,
               CASE WHEN length(ipfs_path) > 500 THEN 'ipfs_path' END
           ], lambda c: c IS NOT NULL) AS too_long,
           EXISTS (
               SELECT 1 FROM token_records r WHERE r.token_id = f.token_id
                   AND r.source_ip = f.source_ip AND r.node_name = f.node_name
           ) AS key_existed
    FROM record_feed f
)

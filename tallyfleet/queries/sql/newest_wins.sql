-- The table `stored` after the rows of `incoming` were applied in the order of their `turn`.
WITH ranked AS (
    SELECT *, row_number() OVER (same_key ORDER BY turn) AS by_turn,
           row_number() OVER (same_key ORDER BY updated_at DESC NULLS LAST, turn) AS by_age,
           first_value(turn) OVER (same_key ORDER BY updated_at DESC NULLS LAST, turn)
               AS newest_turn
    FROM incoming
    WINDOW same_key AS (
        PARTITION BY token_id, source_ip, node_name, CASE WHEN token_id IS NULL THEN turn END)
), origins AS (
    SELECT s.id AS old_id, s.created_at, s.db_path, s.ipfs_path, s.synced_at, n.turn,
           'updated' AS change
    FROM stored s JOIN ranked n USING (token_id, source_ip, node_name)
    WHERE n.by_age = 1 AND n.updated_at > s.updated_at
    UNION ALL
    SELECT NULL, created_at, db_path, ipfs_path, TIMESTAMPTZ '2025-03-31 09:30:00+00',
           CASE WHEN updated_at IS NULL THEN turn ELSE newest_turn END, 'inserted'
    FROM ranked ANTI JOIN stored USING (token_id, source_ip, node_name) WHERE by_turn = 1
)
SELECT old_id, source_ip, node_name, did, token_id, o.created_at, updated_at, token_status,
       parent_token_id, token_value, ipfs_data, ipfs_fetched, ipfs_error, o.db_path, o.ipfs_path,
       db_last_modified, o.synced_at, validation_errors, change
FROM origins o JOIN incoming USING (turn)
UNION ALL
SELECT stored.*, 'unchanged' FROM stored ANTI JOIN origins ON id = old_id

-- uses: clean_source_rows
WITH at_nodes AS (
    SELECT token_id, source_ip, node_name, max(updated_at) AS node_time, true AS at_node
    FROM clean_source_rows WHERE token_id <> 'c not found' GROUP BY token_id, source_ip, node_name
), at_centre AS (
    SELECT token_id, source_ip, node_name, max(updated_at) AS central_time, true AS central
    FROM token_records WHERE token_id <> 'c not found' GROUP BY token_id, source_ip, node_name
)
SELECT source_ip, node_name,
       count(*) FILTER (central IS NULL) AS missing_keys,
       count(*) FILTER (at_node IS NULL) AS extra_keys,
       count(*) FILTER (central AND at_node AND (node_time IS NULL OR central_time IS NULL))
           AS undated_keys,
       count(*) FILTER (node_time > central_time) AS behind_keys,
       count(*) FILTER (node_time < central_time) AS ahead_keys,
       count(*) FILTER (node_time = central_time) AS equal_keys
FROM at_nodes FULL JOIN at_centre USING (token_id, source_ip, node_name)
GROUP BY ALL

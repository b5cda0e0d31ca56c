-- uses: source_files
WITH cells AS (
    SELECT db_path, row_id,
           unnest(['did', 'token_id', 'created_at', 'updated_at', 'token_status',
                   'parent_token_id', 'token_value']) AS field,
           unnest([did, token_id, created_at, updated_at, token_status::VARCHAR,
                   parent_token_id, token_value]) AS raw,
           token_columns
    FROM node_tokens JOIN source_files USING (db_path)
    WHERE token_columns IS NOT NULL AND (
        NOT list_contains(token_columns, 'token_status')
        OR token_status IN (0, 1, 2, 3, 5, 9) OR token_status BETWEEN 12 AND 17)
), read_cells AS (
    SELECT db_path, row_id, field,
           CASE WHEN list_contains(token_columns, field) THEN raw ELSE 'c not found' END AS cell,
           nullif(regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
               AS as_text,
           replace(replace(cell, 'Z', ''), '+00:00', '') AS unzoned,
           CASE WHEN regexp_full_match(cell, '\d{1,10}(\.\d{1,6})?')
                THEN make_timestamp((cell::DECIMAL(24, 6) * 1000000)::BIGINT)
                WHEN regexp_full_match(
                         unzoned, '\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?(\.\d{1,6})?')
                     AND NOT starts_with(unzoned, '0000')
                THEN try_strptime(
                    replace(unzoned, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
           END AT TIME ZONE 'UTC' AS as_time
    FROM cells
)
SELECT db_path, row_id, source_ip, node_name,
       max(as_text) FILTER (field = 'did') AS did,
       max(as_text) FILTER (field = 'token_id') AS token_id,
       max(as_time) FILTER (field = 'created_at') AS created_at,
       max(as_time) FILTER (field = 'updated_at') AS updated_at,
       max(as_text) FILTER (field = 'token_status') AS token_status,
       max(as_text) FILTER (field = 'parent_token_id') AS parent_token_id,
       max(as_text) FILTER (field = 'token_value') AS token_value,
       modified_at AS db_last_modified
FROM read_cells JOIN source_files USING (db_path)
GROUP BY db_path, row_id, source_ip, node_name, modified_at

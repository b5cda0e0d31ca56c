WITH lists AS (
    SELECT session_id,
           CASE WHEN json_valid(error_summary) THEN json_extract(error_summary, '$[*]') END AS items
    FROM sync_sessions
), last_ten AS (
    SELECT session_id, unnest(items[greatest(len(items) - 9, 1):]) AS item FROM lists
    WHERE len(list_filter(items, lambda item: coalesce(json_type(item), '') <> 'OBJECT')) = 0
)
SELECT session_id,
       CASE WHEN json_type(item, '$.type') = 'VARCHAR' THEN item ->> '$.type'
            ELSE 'unknown' END AS error_type,
       count(*) AS error_count
FROM last_ten GROUP BY ALL

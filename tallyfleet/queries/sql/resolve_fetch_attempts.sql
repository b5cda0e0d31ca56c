WITH taken AS (
    SELECT *, row_number() OVER (PARTITION BY ipfs_path, token_id ORDER BY attempt_no) AS turn
    FROM (SELECT DISTINCT * FROM fetch_attempts)
    QUALIFY turn <= 5
), deciding AS (
    SELECT *,
           regexp_replace(stdout_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS content,
           regexp_replace(stderr_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS complaint
    FROM taken
    WINDOW pair AS (PARTITION BY ipfs_path, token_id)
    QUALIFY turn = coalesce(min(turn) FILTER (exit_code IS NOT NULL) OVER pair, max(turn) OVER pair)
)
SELECT ipfs_path, token_id, turn::INTEGER AS attempts_used,
       coalesce(exit_code = 0, false) AS ipfs_fetched,
       CASE WHEN exit_code = 0 THEN nullif(content, '') END AS ipfs_data,
       CASE WHEN exit_code IS NULL THEN 'IPFS timeout'
            WHEN exit_code = 0 THEN NULL
            WHEN coalesce(stderr_text, '') = '' THEN 'Unknown error'
            ELSE left(complaint, 500) END AS ipfs_error
FROM deciding

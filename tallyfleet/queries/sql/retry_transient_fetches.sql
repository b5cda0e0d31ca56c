-- uses: resolve_fetch_attempts
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT *, row_number() OVER (pair ORDER BY attempt_no) AS turn, count(*) OVER pair AS last_turn,
           coalesce(exit_code <> 0 AND contains(stderr_text, 'repo.lock'), false) AS is_lock
    FROM (SELECT DISTINCT * FROM fetch_attempts)
    WINDOW pair AS (PARTITION BY ipfs_path, token_id)
), asked AS (
    SELECT ipfs_path, token_id, attempts_used::BIGINT AS turn, 0 AS calls_made, 0 AS locks,
           0 AS timeouts, false AS is_done
    FROM resolve_fetch_attempts
    WHERE ipfs_error = 'IPFS timeout' OR contains(ipfs_error, 'repo.lock')
    UNION ALL
    SELECT a.ipfs_path, a.token_id, c.turn, calls_made + 1,
           CASE WHEN is_lock THEN locks + 1 ELSE 0 END, timeouts + (exit_code IS NULL)::INTEGER,
           CASE WHEN is_lock THEN locks = 2 WHEN exit_code IS NULL THEN timeouts = 4 ELSE true END
    FROM asked a JOIN calls c ON c.ipfs_path = a.ipfs_path AND c.token_id = a.token_id
    WHERE NOT is_done AND c.turn = least(a.turn + 1, last_turn)
), unfetched AS (
    SELECT ipfs_path, token_id, count(*) AS records FROM token_records
    WHERE ipfs_fetched IS NOT TRUE GROUP BY ALL
), answers AS (
    SELECT *,
           regexp_replace(stdout_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS content,
           regexp_replace(stderr_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS complaint
    FROM asked JOIN calls USING (ipfs_path, token_id, turn) WHERE is_done
)
SELECT ipfs_path, token_id, calls_made, coalesce(exit_code = 0, false) AS ipfs_fetched,
       CASE WHEN exit_code = 0 THEN nullif(content, '') END AS ipfs_data,
       CASE WHEN exit_code IS NULL THEN 'IPFS timeout'
            WHEN exit_code = 0 THEN NULL
            WHEN coalesce(stderr_text, '') = '' THEN 'Unknown error'
            ELSE left(complaint, 500) END AS ipfs_error,
       CASE WHEN exit_code = 0 THEN coalesce(records, 0) ELSE 0 END AS records_repaired
FROM answers LEFT JOIN unfetched USING (ipfs_path, token_id)

WITH first_calls AS (
    SELECT token_id, exit_code, true AS asked,
           regexp_extract_all(coalesce(stdout_text, ''), '[^\pZ\t-\r\x85]+') AS words
    FROM fetch_attempts WHERE ipfs_path = '/fleet/issuer/mint/.ipfs'
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY attempt_no) = 1
)
SELECT token_id, words[1] AS token_name, words[3] AS creator_did,
       try_cast(regexp_extract(words[2], '^[+-]?\d+$') AS INTEGER) AS token_number,
       CASE WHEN asked IS NULL THEN 'fetch_failed'
            WHEN exit_code IS NULL THEN 'timeout'
            WHEN exit_code <> 0 THEN 'fetch_failed'
            WHEN len(words) <> 3 THEN 'bad_format'
            WHEN token_number IS NULL THEN 'bad_number'
            ELSE 'ok' END AS outcome
FROM ft_tokens LEFT JOIN first_calls USING (token_id)

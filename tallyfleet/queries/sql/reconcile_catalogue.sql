WITH copies AS (
    SELECT token_id, id, regexp_extract_all(ipfs_data, '[^\pZ\t-\r\x85]+') AS words
    FROM token_records WHERE ipfs_fetched
)
SELECT token_id, count(id) AS fetched_copies,
       count(*) FILTER (
           len(words) = 3 AND words[1] = token_name AND words[3] = creator_did
           AND try_cast(regexp_extract(words[2], '^[+-]?\d+$') AS HUGEINT) = token_number
       ) AS agreeing_copies,
       CASE WHEN fetched_copies = 0 THEN 'unseen'
            WHEN agreeing_copies = fetched_copies THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM token_info LEFT JOIN copies USING (token_id)
GROUP BY token_id

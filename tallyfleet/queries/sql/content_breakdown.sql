SELECT pieces[1] AS token_name,
       try_cast(regexp_extract(pieces[2], '^[+-]?\d+$') AS INTEGER) AS token_number,
       coalesce(pieces[3], '') AS creator_did, count(*) AS record_count
FROM (SELECT string_split(ipfs_data, ' ') AS pieces FROM token_records WHERE ipfs_fetched)
WHERE pieces IS NOT NULL
GROUP BY ALL

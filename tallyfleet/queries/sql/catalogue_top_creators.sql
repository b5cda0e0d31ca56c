SELECT row_number() OVER (ORDER BY count(*) DESC, creator_did NULLS LAST)::INTEGER AS place,
       creator_did, count(*) AS token_count
FROM token_info GROUP BY creator_did
QUALIFY place <= 10

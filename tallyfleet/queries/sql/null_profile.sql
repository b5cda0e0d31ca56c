SELECT count(*) AS total_rows, count(*) - count(did) AS null_did,
       count(*) - count(token_id) AS null_token_id,
       count(*) - count(created_at) AS null_created_at
FROM token_records

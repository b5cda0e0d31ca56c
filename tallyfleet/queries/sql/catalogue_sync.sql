-- uses: judged_catalogue_ids
WITH parsed AS (SELECT DISTINCT * FROM judged_catalogue_ids WHERE outcome = 'ok')
SELECT * FROM token_info WHERE token_id NOT IN (SELECT token_id FROM parsed)
UNION ALL
SELECT p.token_id, p.token_name, p.token_number, p.creator_did,
       TIMESTAMPTZ '2025-03-31 09:30:00+00' AS run_time,
       CASE WHEN i.token_id IS NULL THEN run_time ELSE i.created_at END
FROM parsed p LEFT JOIN token_info i ON i.token_id = p.token_id

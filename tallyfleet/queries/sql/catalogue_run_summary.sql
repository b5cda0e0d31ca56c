-- uses: judged_catalogue_ids
SELECT outcome, count(*) AS token_count,
       100 * count(*) / (SELECT count(*) FROM ft_tokens) AS share_pct
FROM judged_catalogue_ids GROUP BY outcome

SELECT count(*) AS total_tokens,
       count(*) FILTER (last_updated > TIMESTAMPTZ '2025-03-31 08:30:00+00') AS recent_syncs,
       recent_syncs / 60 AS tokens_per_minute
FROM token_info

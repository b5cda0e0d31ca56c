-- uses: stated_facts
SELECT source_ip, fact_kind, count(*) FILTER (succeeded) AS successes,
       count(*) FILTER (NOT succeeded) AS failures, 100 * successes / count(*) AS success_rate,
       max(logged_at) FILTER (succeeded) AS last_success
FROM stated_facts WHERE (log_kind, fact_kind) IN (('ipfs', 'fetch'), ('sql', 'sql'))
GROUP BY source_ip, fact_kind

-- uses: log_facts
SELECT subject AS token_id,
       count(*) FILTER (fact_kind = 'fetch' AND succeeded) AS fetch_ok,
       count(*) FILTER (fact_kind = 'fetch' AND NOT succeeded) AS fetch_failed,
       count(*) FILTER (fact_kind = 'validation' AND NOT succeeded) AS validation_failed,
       max(logged_at) FILTER (fact_kind = 'fetch' AND NOT succeeded) AS last_fetch_failure,
       (max(logged_at) FILTER (fact_kind = 'fetch' AND succeeded) > last_fetch_failure) IS TRUE
           AS recovered
FROM log_facts WHERE fact_kind IN ('fetch', 'validation')
GROUP BY subject HAVING NOT bool_and(succeeded)

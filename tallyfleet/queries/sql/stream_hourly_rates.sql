-- uses: log_facts
SELECT date_trunc('hour', logged_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       avg(rate) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate, count(*) AS samples
FROM log_facts WHERE fact_kind = 'progress' AND logged_at IS NOT NULL GROUP BY ALL

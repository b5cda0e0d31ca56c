-- uses: log_facts
SELECT source_ip, strftime(logged_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:00') AS hour_label,
       avg(rate) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate, count(*) AS samples
FROM log_facts WHERE fact_kind = 'progress' AND logged_at IS NOT NULL GROUP BY ALL

SELECT hour(synced_at AT TIME ZONE 'UTC')::INTEGER AS hour_of_day,
       count(*) AS records_processed, count(*) / 60 AS avg_records_per_minute
FROM token_records WHERE synced_at > TIMESTAMPTZ '2025-03-30 09:30:00+00' GROUP BY hour_of_day

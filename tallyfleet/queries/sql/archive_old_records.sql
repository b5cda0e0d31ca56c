SELECT *, CASE WHEN synced_at < TIMESTAMPTZ '2025-03-24 09:30:00+00'
               THEN make_timestamp(epoch_us(synced_at))::DATE END AS archive_day
FROM token_records

SELECT * FROM token_records WHERE synced_at > TIMESTAMPTZ '2025-03-31 08:30:00+00'

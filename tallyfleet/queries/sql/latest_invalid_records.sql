SELECT id, token_id, validation_errors, synced_at FROM token_records
WHERE validation_errors IS NOT NULL ORDER BY synced_at DESC NULLS LAST, id DESC LIMIT 10

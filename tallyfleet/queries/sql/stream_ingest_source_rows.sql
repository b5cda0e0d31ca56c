-- uses: prepared_rows, plan_changed_sources
SELECT * FROM prepared_rows
WHERE db_path IN (SELECT db_path FROM plan_changed_sources WHERE needs_sync)

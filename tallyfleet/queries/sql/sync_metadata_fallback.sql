-- uses: before_capture=fully_synced_records, captured_rows=rows_without_program, metadata_captured
SELECT * FROM metadata_captured

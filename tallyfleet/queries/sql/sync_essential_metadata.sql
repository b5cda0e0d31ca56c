-- uses: before_capture=stored_records, captured_rows=clean_source_rows, metadata_captured
SELECT * FROM metadata_captured

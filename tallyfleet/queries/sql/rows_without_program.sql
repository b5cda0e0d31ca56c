-- uses: stream_ingest_source_rows, map_store_programs
SELECT * FROM stream_ingest_source_rows
WHERE ipfs_path IS NOT NULL
  AND db_path IN (SELECT db_path FROM map_store_programs WHERE program_path IS NULL)

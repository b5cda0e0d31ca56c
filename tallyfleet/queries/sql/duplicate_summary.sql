-- uses: cleanup_central_tables
SELECT total_rows, unique_token_ids, duplicate_rows, excess_rows
FROM cleanup_central_tables WHERE stage = 'Current State'

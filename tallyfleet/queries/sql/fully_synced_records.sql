-- uses: stored=stored_records, incoming=enriched_rows_in_turn, newest_wins
SELECT old_id AS id, * EXCLUDE (old_id, change) FROM newest_wins

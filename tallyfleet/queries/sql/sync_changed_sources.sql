-- uses: stored=stored_records, incoming=changed_rows_in_turn, newest_wins
SELECT * EXCLUDE (change) FROM newest_wins

-- uses: stored=stored_records, incoming=feed_in_turn, newest_wins
SELECT * EXCLUDE (change) FROM newest_wins

SELECT DISTINCT *, feed_id AS turn FROM record_feed

-- uses: prepared_rows
SELECT *, row_number() OVER (ORDER BY db_path, row_id) AS turn FROM prepared_rows

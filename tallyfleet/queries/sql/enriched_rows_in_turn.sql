-- uses: changed_rows_in_turn, rows_without_program
SELECT * FROM changed_rows_in_turn ANTI JOIN rows_without_program USING (db_path)

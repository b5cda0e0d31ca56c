SELECT * FROM token_records

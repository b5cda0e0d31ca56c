SELECT entry_path AS db_path, source_ip, string_split(entry_path, '/')[-3] AS node_name,
       modified_at, token_columns
FROM fs_entries
WHERE entry_kind = 'file' AND ends_with(entry_path, '/Ledger/ledger.db')

-- uses: source_files, searched_folders
WITH tried AS (
    SELECT db_path, folder || '/ipfs' AS program_path, levels_up, levels_up AS turn
    FROM searched_folders
    UNION SELECT db_path, mount || '/usr/local/bin/ipfs', NULL, 10 FROM searched_folders
    UNION SELECT db_path, mount || '/usr/bin/ipfs', NULL, 11 FROM searched_folders
    UNION SELECT db_path, mount || '/bin/ipfs', NULL, 12 FROM searched_folders
), found AS (
    SELECT tried.* FROM tried JOIN fs_entries ON entry_path = program_path
    WHERE entry_kind = 'file' AND is_executable
    QUALIFY row_number() OVER (PARTITION BY db_path ORDER BY turn) = 1
)
SELECT db_path, program_path, levels_up FROM source_files LEFT JOIN found USING (db_path)

-- uses: searched_folders
WITH stores AS (
    SELECT entry_path AS ipfs_path FROM fs_entries
    WHERE entry_kind = 'dir' AND entry_path IN (
        SELECT regexp_extract(
            entry_path, '(?s)^(.*/\.ipfs)/(config|datastore|keystore|blocks|version)$', 1)
        FROM fs_entries)
), tried AS (
    SELECT db_path, folder || '/.ipfs' AS ipfs_path, levels_up, levels_up AS turn
    FROM searched_folders
    UNION SELECT db_path, mount || '/work/.ipfs', NULL, 10 FROM searched_folders
    UNION SELECT db_path, mount || '/home/.ipfs', NULL, 11 FROM searched_folders
)
SELECT db_path, ipfs_path, levels_up FROM tried JOIN stores USING (ipfs_path)
QUALIFY row_number() OVER (PARTITION BY db_path ORDER BY turn) = 1

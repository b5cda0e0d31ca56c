-- uses: source_files, nearest_stores
SELECT db_path, source_ip, ipfs_path, levels_up
FROM source_files LEFT JOIN nearest_stores USING (db_path)

-- uses: source_files
SELECT db_path, levels_up::INTEGER AS levels_up,
       array_to_string(pieces[1:len(pieces) - 1 - levels_up], '/') AS folder,
       CASE WHEN len(pieces) > 3 THEN array_to_string(pieces[1:3], '/') END AS mount
FROM (
    SELECT db_path, string_split(db_path, '/') AS pieces, unnest(range(10)) AS levels_up
    FROM (SELECT db_path FROM source_files UNION SELECT db_path FROM db_images)
)
WHERE levels_up < len(pieces) - 1

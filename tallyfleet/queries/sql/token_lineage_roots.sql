WITH RECURSIVE parents AS MATERIALIZED (
    SELECT token_id, nullif(nullif(parent_token_id, ''), 'c not found') AS parent
    FROM token_records WHERE token_id <> 'c not found'
    QUALIFY row_number() OVER (
        PARTITION BY token_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
), descent AS (
    SELECT token_id, CASE WHEN parent IS NULL THEN 'rooted' ELSE 'orphaned' END AS lineage,
           coalesce(parent, token_id) AS root_id, (parent IS NOT NULL)::INTEGER AS generations
    FROM parents WHERE parent IS NULL OR parent NOT IN (SELECT token_id FROM parents)
    UNION ALL
    SELECT p.token_id, lineage, root_id, generations + 1
    FROM parents p JOIN descent d ON p.parent = d.token_id
)
SELECT token_id, coalesce(lineage, 'cyclic') AS lineage, root_id, generations
FROM parents LEFT JOIN descent USING (token_id)

-- uses: validate_records
SELECT severity, finding, count(*) AS record_count
FROM (
    SELECT 'error' AS severity, unnest(errors) AS finding FROM validate_records
    UNION ALL SELECT 'warning', unnest(warnings) FROM validate_records
)
GROUP BY severity, finding

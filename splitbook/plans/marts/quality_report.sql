-- uses: quality_failures
SELECT
    model, column_name, check_name,
    if(check_name = 'unique', count(occurrences), coalesce(sum(occurrences), 0))::BIGINT
        AS failures,
    failures = 0 AS passed
FROM declared_checks LEFT JOIN quality_failures USING (model, column_name, check_name)
GROUP BY model, column_name, check_name

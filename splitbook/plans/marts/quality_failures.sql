-- uses: declared_checks
SELECT model, column_name, check_name, failing_value, count(*) AS occurrences
FROM (SELECT model, column_name, check_name, unnest(cells) AS failing_value FROM declared_checks)
WHERE (failing_value IS NULL) = (check_name = 'not_null')
GROUP BY ALL
HAVING check_name = 'not_null' OR occurrences > 1

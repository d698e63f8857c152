WITH levels AS (
    SELECT DISTINCT employee_name, effective_from, level::DECIMAL(14, 2) AS level
    FROM config_commission, unnest([0, lower_amount, higher_amount]) AS bounds (level)
    WHERE employee_name IS NOT NULL AND effective_from IS NOT NULL AND level >= 0
), coverage AS (
    SELECT
        employee_name, effective_from, level,
        CASE count(*) FILTER (coalesce(lower_amount, 0) <= level
            AND coalesce(level < higher_amount, true))
            WHEN 0 THEN 'gap' WHEN 1 THEN 'sound' ELSE 'overlap'
        END AS issue
    FROM levels JOIN config_commission USING (employee_name, effective_from)
    GROUP BY ALL
), turns AS (
    SELECT * FROM coverage
    QUALIFY issue IS DISTINCT FROM
        lag(issue) OVER (PARTITION BY employee_name, effective_from ORDER BY level)
)
SELECT
    employee_name, effective_from, level AS range_from,
    lead(level) OVER (PARTITION BY employee_name, effective_from ORDER BY level) AS range_to, issue
FROM turns
QUALIFY issue <> 'sound'

WITH plan_rows (source_table, employee_name, effective_from) AS (
    SELECT 'config_bonus', employee_name, effective_from FROM config_bonus
    UNION ALL
    SELECT 'config_commission', employee_name, effective_from FROM config_commission
    UNION ALL
    SELECT 'config_commission_relationship', primary_employee__name, effective_from
    FROM config_commission_relationship
    UNION ALL
    SELECT 'config_draw', employee_name, effective_from FROM config_draw
)
SELECT
    source_table, employee_name, effective_from,
    lead(effective_from) OVER versions - 1 AS valid_through,
    row_number() OVER versions AS version_number,
    count(*) AS row_count,
    effective_from <= DATE '2026-06-30' AND coalesce(valid_through >= DATE '2026-06-30', true)
        AS is_in_force
FROM plan_rows
WHERE employee_name IS NOT NULL AND effective_from IS NOT NULL
GROUP BY source_table, employee_name, effective_from
WINDOW versions AS (PARTITION BY source_table, employee_name ORDER BY effective_from)

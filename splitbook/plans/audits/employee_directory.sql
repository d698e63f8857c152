-- uses: plan_sheet_rows
WITH mentions AS (
    SELECT source_table, employee_name, employee_email, effective_from
    FROM plan_sheet_rows WHERE is_named
    UNION ALL
    SELECT 'secondary', secondary_employee_name, secondary__employee_email, effective_from
    FROM plan_sheet_rows WHERE has_secondary
), named AS (
    SELECT
        *,
        CASE WHEN coalesce(effective_from <= DATE '2026-06-30', true) THEN
            nullif(trim(regexp_replace(lower(employee_email), '[\pZ\t-\r\x85]+', ' ', 'g')), '')
        END AS email
    FROM mentions
), people AS (
    SELECT
        employee_name,
        count(*) FILTER (source_table = 'config_bonus') AS config_bonus_rows,
        count(*) FILTER (source_table = 'config_commission') AS config_commission_rows,
        count(*) FILTER (source_table = 'config_commission_relationship')
            AS config_commission_relationship_rows,
        count(*) FILTER (source_table = 'config_draw') AS config_draw_rows,
        count(*) FILTER (source_table = 'secondary') AS secondary_rows,
        any_value(email ORDER BY effective_from DESC NULLS LAST, email DESC) AS employee_email,
        count(DISTINCT email) AS distinct_emails
    FROM named
    GROUP BY employee_name
)
SELECT *, count(employee_email) OVER (PARTITION BY employee_email) AS names_with_email
FROM people

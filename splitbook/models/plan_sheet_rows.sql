-- The rows of all four plan sheets, with whom each is for.
WITH sheets AS (
    SELECT 'config_bonus' AS source_table, * FROM config_bonus
    UNION ALL BY NAME
    SELECT 'config_commission' AS source_table, * FROM config_commission
    UNION ALL BY NAME
    SELECT
        'config_commission_relationship' AS source_table, *,
        primary_employee__name AS employee_name, primary_employee_email AS employee_email
    FROM config_commission_relationship
    UNION ALL BY NAME
    SELECT 'config_draw' AS source_table, * FROM config_draw
)
SELECT
    *,
    coalesce(regexp_matches(employee_name, '[^\pZ\t-\r\x85]'), false) AS is_named,
    regexp_matches(secondary_employee_name, '[^\pZ\t-\r\x85]') AS has_secondary
FROM sheets

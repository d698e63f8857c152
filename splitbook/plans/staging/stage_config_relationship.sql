SELECT
    md5('config_commission_relationship-' || row_number() OVER sheet)
        AS config_commission_relationship_pk,
    * EXCLUDE (source_order) RENAME (
        primary_employee__name AS primary_recruiter_name,
        primary_employee_email AS primary_recruiter_email,
        secondary_employee_name AS secondary_recruiter_name,
        secondary__employee_email AS secondary_recruiter_email
    ),
    'config_commission_relationship' AS source_key, row_number() OVER sheet AS source_row_number
FROM config_commission_relationship
WINDOW sheet AS (ORDER BY source_order)

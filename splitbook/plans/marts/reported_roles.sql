-- The active roles of all current invoices, once for each relationship row of their recruiter.
-- uses: submitted_roles
SELECT
    role.*,
    md5('form_response-' || source_row_number) AS form_response_pk,
    year(offer_signature_date)::INTEGER AS reporting_year,
    primary_employee_email AS recruiter_email
FROM submitted_roles AS role
LEFT JOIN config_commission_relationship ON primary_employee__name = recruiter_name
WHERE is_latest AND is_active AND fee IS NOT NULL AND offer_signature_date IS NOT NULL

-- uses: reported_roles
SELECT
    md5(concat_ws('-', form_response_pk, coalesce(recruiter_email, '<null>'), credit_role))
        AS invoice_detail_pk,
    form_response_pk, job_order_number, client_name, candidate_name, fee AS invoice_amount,
    inv_date, inv_due_date, form_timestamp AS last_modified, recruiter_name, credit_role,
    share AS credit_percentage, (share * fee)::DECIMAL(34, 14) AS credit_amount, recruiter_email,
    sum(share) OVER (PARTITION BY source_order) = 1 AS is_valid_split, split_description
FROM reported_roles
WHERE reporting_year = 2026

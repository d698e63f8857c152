-- Every submission of the placement form, priced, parsed, numbered and ranked within its job.
WITH parsed AS (
    SELECT
        *,
        row_number() OVER (ORDER BY source_order) AS source_row_number,
        row_number() OVER (
            PARTITION BY job_order_number ORDER BY form_timestamp DESC NULLS LAST, source_order DESC
        ) = 1 AS is_latest,
        (billing_percentage_rate * candidate_s_base_salary::DECIMAL(24, 2))::DECIMAL(24, 8) AS fee,
        try_cast(regexp_extract(invoice_payment_terms, '\b[0-9]+\b') AS INTEGER) AS term_days,
        CASE reference_date_for_terms
            WHEN 'Work Start Date' THEN work_start_date
            WHEN 'Offer Signature Date' THEN offer_signature_date
        END AS inv_date,
        regexp_extract(
            regexp_replace(candidate_ownership_percentage_, '[^0-9.-]', '', 'g'),
            '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$'
        ) AS ownership_number
    FROM form_response
)
SELECT
    *,
    round(fee, 2)::DECIMAL(38, 2) AS invoice_amount,
    CASE WHEN term_days <= DATE '9999-12-31' - inv_date
        THEN inv_date + term_days END AS inv_due_date,
    try_cast(try_cast(ownership_number AS DECIMAL(20, 4)) * 0.01 AS DECIMAL(9, 6))
        AS ownership_share
FROM parsed

SELECT
    md5('form_payment-' || row_number() OVER sheet) AS form_payment_pk,
    job_order_number, payment_received_date::DATE AS payment_received_date,
    employee__name AS recruiter_name,
    'form_payment' AS source_key, row_number() OVER sheet AS source_row_number
FROM form_payment
WINDOW sheet AS (ORDER BY source_order)

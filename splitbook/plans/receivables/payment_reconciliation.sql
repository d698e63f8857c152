-- uses: submitted_credits, invoice_register
WITH receipts AS (
    SELECT
        job_order_number, employee__name AS recruiter_name, count(*) AS logged,
        min(payment_received_date)::DATE AS first_received,
        max(payment_received_date)::DATE AS last_received
    FROM form_payment
    GROUP BY ALL
)
SELECT
    job_order_number, recruiter_name,
    CASE
        WHEN credited_amount IS NOT NULL THEN if(logged IS NULL, 'unpaid', 'matched')
        WHEN job_order_number IN (SELECT job_order_number FROM invoice_register) THEN 'not_credited'
        ELSE 'unknown_job'
    END AS status,
    credited_amount, coalesce(logged, 0) AS receipt_count, first_received, last_received
FROM (SELECT * FROM submitted_credits WHERE is_latest)
FULL JOIN receipts USING (job_order_number, recruiter_name)

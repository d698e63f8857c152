-- uses: guarantee_period_end
WITH receipts AS (
    SELECT
        job_order_number, employee__name AS recruiter_name,
        max(payment_received_date)::DATE AS date_received
    FROM form_payment
    GROUP BY ALL
)
SELECT
    source_order, recruiter_name, job_order_number, held.guarantee_period_end, date_received,
    greatest(held.guarantee_period_end, date_received) AS commission_pay_date,
    if(
        day(commission_pay_date) > 15,
        last_day(commission_pay_date),
        make_date(year(commission_pay_date), month(commission_pay_date), 15)
    ) AS date_paid
FROM guarantee_period_end AS held LEFT JOIN receipts USING (job_order_number, recruiter_name)

-- uses: payroll_register, paid_invoices, pay_on_other_years
WITH fees AS (
    SELECT
        pay_date,
        coalesce(sum(invoice_amount), 0) AS collected,
        coalesce(sum(invoice_amount) FILTER (year(offer_signature_date) IS DISTINCT FROM 2026), 0)
            AS collected_on_other_years
    FROM payroll_dates LEFT JOIN paid_invoices
        ON last_day(paid_on) = last_day(pay_date) AND (day(paid_on) <= 15) = (day(pay_date) = 15)
    GROUP BY pay_date
), cycles AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(net_pay), 0) FROM payroll_register AS line
            WHERE line.pay_date = fees.pay_date
        ) AS registered,
        (
            SELECT coalesce(sum(amount), 0) FROM pay_on_other_years
            WHERE last_day(due) = last_day(pay_date) AND (day(due) <= 15) = (day(pay_date) = 15)
        ) AS paid_on_other_years
    FROM fees
)
SELECT
    pay_date, collected,
    registered + paid_on_other_years AS payroll,
    collected - payroll AS surplus,
    sum(collected - payroll) OVER (ORDER BY pay_date) AS surplus_to_date,
    collected_on_other_years, paid_on_other_years
FROM cycles

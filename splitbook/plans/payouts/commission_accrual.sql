-- uses: tiered_commission_flat, commission_pay_dates
WITH months AS (
    SELECT make_date(2026, month, 1) AS month_start, last_day(month_start) AS month_end
    FROM range(1, 13) AS numbers (month)
)
SELECT
    recruiter_name, month_end,
    sum(if(inv_date < month_start, commission_amount, 0))
        - sum(if(date_paid < month_start, commission_amount, 0)) AS opening_liability,
    sum(if(inv_date BETWEEN month_start AND month_end, commission_amount, 0)) AS earned,
    sum(if(date_paid BETWEEN month_start AND month_end, commission_amount, 0)) AS paid,
    opening_liability + earned - paid AS closing_liability
FROM tiered_commission_flat JOIN commission_pay_dates USING (source_order, recruiter_name), months
WHERE commission_amount IS NOT NULL
GROUP BY recruiter_name, month_end

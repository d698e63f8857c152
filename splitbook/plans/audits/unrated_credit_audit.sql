-- uses: tiered_commission_flat
SELECT
    recruiter_name,
    CASE
        WHEN inv_date IS NULL THEN 'no_invoice_date'
        WHEN effective_from IS NOT NULL THEN 'no_rate_at_level'
        WHEN recruiter_name IN (
            SELECT employee_name FROM config_commission AS tier
            WHERE tier.effective_from IS NOT NULL
        ) THEN 'schedule_starts_later'
        ELSE 'no_schedule'
    END AS reason,
    count(*) AS invoice_count,
    sum(credited_amount) AS credited_total,
    min(inv_date) AS first_inv_date,
    max(inv_date) AS last_inv_date
FROM tiered_commission_flat
WHERE commission_amount IS NULL
GROUP BY recruiter_name, reason

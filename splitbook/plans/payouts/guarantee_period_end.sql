-- uses: credit_rules
SELECT
    *,
    CASE WHEN hold_days BETWEEN DATE '0001-01-01' - inv_date AND DATE '9999-12-31' - inv_date
        THEN inv_date + hold_days
    END AS guarantee_period_end
FROM (
    SELECT
        source_order, recruiter_name, job_order_number, inv_date,
        coalesce(max(commission_hold_days), 0) AS hold_days
    FROM credit_rules
    GROUP BY ALL
)

-- uses: credit_schedules
SELECT
    credit.source_order, recruiter_name, job_order_number, inv_date, credited_amount,
    running_credited, schedule_date AS effective_from, commission_tier, commission_percentage,
    round(credited_amount * commission_percentage, 2)::DECIMAL(38, 2) AS commission_amount
FROM credit_schedules AS credit
LEFT JOIN config_commission AS tier
    ON employee_name = recruiter_name AND tier.effective_from = schedule_date
    AND coalesce(lower_amount, 0) <= running_credited
    AND coalesce(running_credited < higher_amount, true)
QUALIFY row_number() OVER (
    PARTITION BY credit.source_order, recruiter_name
    ORDER BY coalesce(lower_amount, 0) DESC, tier.source_order DESC
) = 1

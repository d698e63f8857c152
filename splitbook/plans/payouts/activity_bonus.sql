-- uses: stream_activity_recipients
SELECT
    recruiter_name, bonus_month, source_order AS plan_source_order, bonus_plan, bonus_amount,
    last_day(bonus_month) AS pay_date
FROM stream_activity_recipients JOIN config_bonus ON employee_name = recruiter_name
WHERE bonus_threshold IS NULL AND bonus_amount IS NOT NULL
    AND bonus_start_date <= bonus_month AND effective_from <= bonus_month
    AND coalesce(bonus_end_date >= bonus_month, true)
QUALIFY row_number() OVER (
    PARTITION BY recruiter_name, bonus_month ORDER BY effective_from DESC, source_order DESC
) = 1

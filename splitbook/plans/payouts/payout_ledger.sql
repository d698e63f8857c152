-- uses: tiered_commission_flat, commission_pay_dates, activity_bonus, threshold_bonus
SELECT
    'commission' AS payout_type, recruiter_name, source_order, flat.inv_date AS event_date,
    flat.job_order_number, NULL AS bonus_plan, commission_amount, NULL AS bonus_amount, date_paid,
    is_valid_split
FROM tiered_commission_flat AS flat
JOIN commission_pay_dates USING (source_order, recruiter_name)
JOIN credited_sales USING (source_order, recruiter_name)
UNION ALL
SELECT
    'activity_bonus', recruiter_name, plan_source_order, bonus_month, NULL, bonus_plan, NULL,
    bonus_amount, pay_date, NULL
FROM activity_bonus
UNION ALL
SELECT
    'threshold_bonus', recruiter_name, plan_source_order, reached_date, NULL, bonus_plan, NULL,
    bonus_amount, pay_date, NULL
FROM threshold_bonus

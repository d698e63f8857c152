-- as of: 2026-06-30
-- uses: threshold_bonus
WITH running_plans AS (
    SELECT
        plan_source_order, recruiter_name, bonus_plan, bonus_start_date, bonus_end_date,
        bonus_threshold, bonus_amount,
        (
            SELECT coalesce(sum(credited_amount), 0) FROM credited_sales AS credit
            WHERE credit.recruiter_name = plan.recruiter_name
                AND inv_date BETWEEN bonus_start_date AND DATE '2026-06-30'
        ) AS sales_to_date
    FROM current_sales_plans AS plan
    WHERE bonus_start_date <= DATE '2026-06-30'
        AND coalesce(bonus_end_date >= DATE '2026-06-30', true)
), reached AS (
    SELECT plan_source_order, reached_date FROM threshold_bonus
    WHERE reached_date <= DATE '2026-06-30'
)
SELECT
    *,
    if(reached_date IS NULL, greatest(bonus_threshold - sales_to_date, 0), 0) AS sales_needed,
    (bonus_end_date - DATE '2026-06-30')::INTEGER AS days_left
FROM running_plans LEFT JOIN reached USING (plan_source_order)

-- uses: credited_sales, current_sales_plans
WITH progress AS (
    SELECT
        plan_source_order, recruiter_name, bonus_plan, bonus_start_date, bonus_threshold,
        bonus_amount, inv_date AS reached_date,
        sum(credited_amount) OVER (PARTITION BY plan_source_order ORDER BY inv_date)
            AS sales_at_reach,
        if(day(inv_date) > 15, last_day(inv_date), make_date(year(inv_date), month(inv_date), 15))
            AS pay_date
    FROM current_sales_plans JOIN credited_sales USING (recruiter_name)
    WHERE inv_date >= bonus_start_date AND coalesce(inv_date <= bonus_end_date, true)
)
SELECT * FROM progress
WHERE sales_at_reach >= bonus_threshold
QUALIFY row_number() OVER (PARTITION BY plan_source_order ORDER BY reached_date) = 1

-- uses: credited_sales
WITH schedules AS (
    SELECT
        *,
        coalesce(lower_amount, 0) AS starts_at,
        (
            SELECT coalesce(sum(credited_amount), 0) FROM credited_sales
            WHERE recruiter_name = employee_name AND coalesce(inv_date <= DATE '2026-06-30', true)
        ) AS sales
    FROM config_commission
    WHERE employee_name IS NOT NULL AND effective_from <= DATE '2026-06-30'
    QUALIFY effective_from = max(effective_from) OVER (PARTITION BY employee_name)
), winners AS (
    SELECT DISTINCT ON (employee_name) * FROM schedules
    WHERE starts_at <= sales AND coalesce(sales < higher_amount, true)
    ORDER BY starts_at DESC, source_order DESC
), standing AS (
    SELECT employee_name, sales, min(starts_at) FILTER (starts_at > sales) AS next_tier_from
    FROM schedules
    GROUP BY ALL
)
SELECT
    employee_name AS recruiter_name, standing.sales AS credited_to_date, commission_tier,
    commission_percentage, next_tier_from, next_tier_from - standing.sales AS sales_needed
FROM standing LEFT JOIN winners USING (employee_name)

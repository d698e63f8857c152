-- Each credit's range of sales is cut at every tier bound inside it.
-- uses: credit_schedules
WITH credits AS (
    SELECT
        *,
        row_number() OVER so_far AS commission_number,
        sum(credited_amount) OVER so_far AS sales_after,
        sales_after - credited_amount AS sales_before
    FROM credit_schedules
    WINDOW so_far AS (PARTITION BY recruiter_name ORDER BY inv_date NULLS FIRST, source_order)
), cuts AS (
    SELECT DISTINCT credits.source_order, recruiter_name, schedule_date, level
    FROM credits
    JOIN config_commission ON employee_name = recruiter_name AND effective_from = schedule_date,
        unnest([sales_before, sales_after, coalesce(lower_amount, 0), higher_amount]) AS cut (level)
    WHERE level BETWEEN least(sales_before, sales_after) AND greatest(sales_before, sales_after)
), stretches AS (
    SELECT
        *,
        lead(level) OVER (PARTITION BY source_order, recruiter_name ORDER BY level) - level
            AS width,
        (
            SELECT commission_percentage FROM config_commission AS tier
            WHERE employee_name = recruiter_name AND effective_from = schedule_date
                AND coalesce(lower_amount, 0) <= level AND coalesce(level < higher_amount, true)
            ORDER BY coalesce(lower_amount, 0) DESC, tier.source_order DESC
            LIMIT 1
        ) AS rate
    FROM cuts
), earnings AS (
    SELECT source_order, recruiter_name, coalesce(sum(width * rate), 0) AS earned
    FROM stretches
    GROUP BY ALL
)
SELECT
    source_order, recruiter_name, job_order_number, inv_date, commission_number, credited_amount,
    sales_before, sales_after,
    round(if(credited_amount < 0, -earned, earned), 2)::DECIMAL(38, 2) AS commission_amount
FROM credits LEFT JOIN earnings USING (source_order, recruiter_name)

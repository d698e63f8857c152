-- uses: credited_sales, payroll_dates
WITH placed AS (
    SELECT
        *, month(inv_date) = month(pay_date)
            AND (day(inv_date) > 15) = (day(pay_date) > 15) AS in_cycle
    FROM credited_sales, payroll_dates
    WHERE year(inv_date) = 2026
), cycles AS (
    SELECT
        recruiter_name, pay_date, count(*) FILTER (in_cycle) AS invoice_count,
        sum(if(in_cycle, credited_amount, 0)) AS cycle_sales
    FROM placed
    GROUP BY ALL
)
SELECT
    *,
    sum(cycle_sales) OVER (series ROWS 5 PRECEDING) AS trailing_sales,
    sum(cycle_sales) OVER series AS cumulative_sales
FROM cycles
WINDOW series AS (PARTITION BY recruiter_name ORDER BY pay_date)

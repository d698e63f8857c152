-- uses: credited_sales
WITH ranked AS (
    SELECT
        date_trunc('month', inv_date)::DATE AS sales_month, recruiter_name,
        count(*) AS invoice_count,
        sum(credited_amount) AS credited_total,
        rank() OVER (PARTITION BY sales_month ORDER BY credited_total DESC) AS sales_rank
    FROM credited_sales
    WHERE inv_date IS NOT NULL
    GROUP BY sales_month, recruiter_name
)
SELECT ranked.*, earlier.sales_rank AS previous_rank
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.recruiter_name = ranked.recruiter_name
    AND earlier.sales_month = ranked.sales_month - INTERVAL 1 MONTH
WHERE ranked.sales_rank <= 10

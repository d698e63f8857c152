-- uses: paid_invoices
WITH waits AS (
    SELECT
        *,
        (paid_on - inv_date)::INTEGER AS days,
        count(days) OVER (PARTITION BY client_name ORDER BY days) AS at_most,
        count(days) OVER (PARTITION BY client_name) AS paid
    FROM paid_invoices
    WHERE inv_date IS NOT NULL
)
SELECT
    client_name, count(*) AS invoice_count, count(days) AS paid_count,
    count(*) FILTER (paid_on > inv_due_date) AS late_count, avg(days) AS mean_days,
    min(days) FILTER (2 * at_most >= paid) AS median_days,
    min(days) FILTER (10 * at_most >= 9 * paid) AS p90_days
FROM waits
GROUP BY ALL

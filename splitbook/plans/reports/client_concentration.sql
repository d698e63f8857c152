-- uses: invoice_register
SELECT
    *,
    rank() OVER largest_first AS client_rank,
    sum(invoiced_amount) OVER largest_first AS cumulative_amount,
    cumulative_amount / nullif(sum(invoiced_amount) OVER (), 0) AS cumulative_share
FROM (
    SELECT client_name, count(*) AS invoice_count, sum(invoice_amount) AS invoiced_amount
    FROM invoice_register
    WHERE year(offer_signature_date) = 2026
    GROUP BY ALL
)
WINDOW largest_first AS (ORDER BY invoiced_amount DESC)

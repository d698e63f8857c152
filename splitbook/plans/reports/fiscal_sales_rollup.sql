-- uses: fiscal_invoice_days
SELECT
    CASE grouping(fiscal_year, fiscal_quarter_number, fiscal_period_number)
        WHEN 0 THEN 'period' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    fiscal_year, fiscal_quarter_number, fiscal_period_number, count(*) AS invoice_count,
    coalesce(sum(invoice_amount), 0) AS invoiced_amount, count(DISTINCT client_name) AS client_count
FROM invoice_register JOIN fiscal_invoice_days USING (inv_date)
GROUP BY ROLLUP (fiscal_year, fiscal_quarter_number, fiscal_period_number)

-- uses: submitted_credits
SELECT
    source_order, recruiter_name, inv_date, year(inv_date)::INTEGER AS sales_year, invoice_amount,
    credited_amount,
    sum(invoice_amount) OVER year_so_far AS gross_ytd,
    sum(credited_amount) OVER year_so_far AS credited_ytd
FROM submitted_credits
WHERE is_latest
WINDOW year_so_far AS (PARTITION BY recruiter_name, year(inv_date) ORDER BY inv_date)

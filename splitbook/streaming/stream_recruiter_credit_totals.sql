-- uses: credited_sales
SELECT
    recruiter_name, count(*) AS invoice_count, sum(invoice_amount) AS gross_sales,
    sum(credited_amount) AS credited_total
FROM credited_sales
GROUP BY ALL

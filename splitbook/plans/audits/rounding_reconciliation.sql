-- uses: credited_sales
SELECT
    source_order, job_order_number, invoice_amount, count(*) AS recruiter_count,
    sum(credited_amount) AS credited_total, credited_total - invoice_amount AS difference
FROM credited_sales
WHERE is_valid_split
GROUP BY source_order, job_order_number, invoice_amount
HAVING difference <> 0

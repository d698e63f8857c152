-- uses: credited_sales
SELECT
    a.recruiter_name AS recruiter_a, b.recruiter_name AS recruiter_b, count(*) AS shared_invoices,
    sum(a.invoice_amount) AS shared_fees, sum(a.credited_amount) AS credited_a,
    sum(b.credited_amount) AS credited_b
FROM credited_sales AS a JOIN credited_sales AS b USING (source_order)
WHERE a.recruiter_name < b.recruiter_name
GROUP BY ALL

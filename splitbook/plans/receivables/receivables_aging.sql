-- uses: paid_invoices
SELECT
    client_name, count(*) AS open_invoices, sum(invoice_amount) AS open_amount,
    sum(if(days <= 0, invoice_amount, 0)) AS not_due,
    sum(if(days BETWEEN 1 AND 30, invoice_amount, 0)) AS overdue_1_30,
    sum(if(days BETWEEN 31 AND 60, invoice_amount, 0)) AS overdue_31_60,
    sum(if(days BETWEEN 61 AND 90, invoice_amount, 0)) AS overdue_61_90,
    sum(if(days > 90, invoice_amount, 0)) AS overdue_over_90,
    sum(if(days IS NULL, invoice_amount, 0)) AS no_due_date
FROM (SELECT *, DATE '2026-06-30' - inv_due_date AS days FROM paid_invoices)
WHERE inv_date <= DATE '2026-06-30' AND coalesce(paid_on > DATE '2026-06-30', true)
GROUP BY ALL

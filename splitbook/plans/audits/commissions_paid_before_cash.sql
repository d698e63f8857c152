-- as of: 2026-06-30
-- uses: payout_ledger, paid_invoices
SELECT
    source_order, invoice.job_order_number, client_name, invoice_amount, inv_due_date,
    count(*) AS recruiters_paid,
    sum(commission_amount) AS commission_paid,
    min(date_paid) AS first_paid
FROM payout_ledger JOIN paid_invoices AS invoice USING (source_order)
WHERE commission_amount IS NOT NULL AND date_paid <= DATE '2026-06-30'
    AND coalesce(paid_on > DATE '2026-06-30', true)
GROUP BY ALL

-- Each current invoice with the day of its first receipt, if any.
-- uses: invoice_register
SELECT
    *,
    (
        SELECT min(payment_received_date)::DATE FROM form_payment AS receipt
        WHERE receipt.job_order_number = invoice.job_order_number
    ) AS paid_on
FROM invoice_register AS invoice

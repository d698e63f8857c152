-- uses: invoice_register
SELECT
    receipt.source_order AS payment_source_order, job_order_number,
    payment_received_date::DATE AS date_received, invoice.source_order AS deal_source_order,
    client_name, invoice_amount, inv_due_date,
    (date_received - inv_due_date)::INTEGER AS days_past_due
FROM form_payment AS receipt LEFT JOIN invoice_register AS invoice USING (job_order_number)

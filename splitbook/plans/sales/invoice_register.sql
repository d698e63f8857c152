-- uses: parsed_submissions
SELECT
    source_order, job_order_number, client_name, candidate_name, position_title,
    offer_signature_date, invoice_amount, inv_date, term_days, inv_due_date
FROM parsed_submissions
WHERE is_latest AND fee IS NOT NULL

-- uses: credited_sales
SELECT * EXCLUDE (client_name, candidate_name, inv_due_date, invoice_amount) FROM credited_sales

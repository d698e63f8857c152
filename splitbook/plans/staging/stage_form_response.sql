-- uses: parsed_submissions
SELECT
    md5('form_response-' || source_row_number) AS form_response_pk,
    form_timestamp AS last_modified, email_address, job_order_number, client_name,
    new_client_needing_w9_ AS is_new_w9, client_billing_address,
    include_fee_calculation AS is_fee_calculation, remit_client_billing_ AS remit_client_billing,
    candidate_name, position_title, client_hiring_manager, billing_percentage_rate,
    candidate_s_base_salary AS candidate_base_salary, fee AS invoice_amount,
    work_start_date, offer_signature_date, invoice_payment_terms, term_days AS payment_term_number,
    inv_date AS payment_term_date, reference_date_for_terms AS invoice_payment_date,
    COLUMNS('^(agreement_job_order|account_manager)_'),
    working_candidate_percentage_ AS working_candidate_percentage, working_candidate_recruiter,
    ownership_share AS candidate_ownership_percentage, candidate_ownership_recruiter,
    COLUMNS('^researcher_'), 'form_response' AS source_key, source_row_number
FROM parsed_submissions
WHERE is_latest AND year(offer_signature_date) = 2026

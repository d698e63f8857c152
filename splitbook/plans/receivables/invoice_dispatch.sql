-- uses: parsed_submissions
WITH invoices AS (
    SELECT
        *,
        nullif(regexp_replace(
            COLUMNS('^(remit_client_billing|client_billing_address|new_client|include_fee)'),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ), '') AS "trimmed_\1"
    FROM parsed_submissions
    WHERE is_latest AND fee IS NOT NULL AND year(offer_signature_date) = 2026
)
SELECT
    source_order, job_order_number, client_name, invoice_amount, inv_date, inv_due_date,
    CASE
        WHEN trimmed_remit_client_billing LIKE '%@%' THEN 'email'
        WHEN NOT regexp_matches(lower(trimmed_remit_client_billing), 'billing[\pZ\t-\r\x85]+address')
            THEN 'instructions'
        WHEN trimmed_client_billing_address IS NOT NULL THEN 'post'
    END AS channel,
    if(channel <> 'post', trimmed_remit_client_billing, trimmed_client_billing_address) AS send_to,
    coalesce(lower(trimmed_new_client) = 'yes', false) AS attach_tax_form,
    CASE WHEN lower(trimmed_include_fee) = 'yes' THEN
        rtrim(rtrim((billing_percentage_rate * 100)::VARCHAR, '0'), '.')
        || '% of ' || candidate_s_base_salary
    END AS fee_calculation,
    concat_ws(
        ',',
        if(regexp_matches(client_name, '[^\pZ\t-\r\x85]'), NULL, 'no_client'),
        if(send_to IS NULL, 'no_recipient', NULL),
        if(invoice_amount <= 0, 'nothing_to_bill', NULL),
        if(inv_date IS NULL, 'no_invoice_date', NULL),
        if(term_days IS NULL, 'unreadable_terms', NULL)
    ) AS blockers
FROM invoices

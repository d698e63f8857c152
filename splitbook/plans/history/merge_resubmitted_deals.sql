-- uses: parsed_submissions
SELECT
    source_order, job_order_number, form_timestamp, client_name, candidate_name,
    billing_percentage_rate, candidate_s_base_salary, offer_signature_date,
    CASE
        WHEN form_timestamp < DATE '2026-07-01' THEN 'unchanged'
        WHEN min(form_timestamp) OVER (PARTITION BY job_order_number) < DATE '2026-07-01'
            THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM parsed_submissions
QUALIFY is_latest

-- uses: submitted_credits
SELECT
    source_order, recruiter_name, job_order_number, client_name, candidate_name, inv_date,
    inv_due_date, invoice_amount, split_share, credited_amount, is_valid_split,
    sum(credited_amount) OVER (PARTITION BY recruiter_name ORDER BY inv_date NULLS FIRST)
        AS running_credited
FROM submitted_credits
WHERE is_latest AND reporting_year = 2026

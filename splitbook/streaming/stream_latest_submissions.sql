-- uses: parsed_submissions
SELECT
    source_order, job_order_number, form_timestamp, client_name, billing_percentage_rate,
    candidate_s_base_salary,
    count(*) OVER job AS submission_count,
    min(form_timestamp) OVER job AS first_submitted
FROM parsed_submissions
WINDOW job AS (PARTITION BY job_order_number)
QUALIFY is_latest

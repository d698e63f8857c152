-- uses: credited_sales
WITH closed AS (
    SELECT DISTINCT ON (job_order_number) job_order_number, source_order
    FROM form_response
    WHERE coalesce(form_timestamp < TIMESTAMP '2026-07-01 00:00:00', true)
    ORDER BY form_timestamp DESC NULLS LAST, source_order DESC
), earlier AS (
    SELECT * FROM submitted_credits SEMI JOIN closed USING (source_order)
    WHERE reporting_year = 2026
), later AS (
    SELECT * FROM credited_sales AS credit
    SEMI JOIN closed ON closed.job_order_number IS NOT DISTINCT FROM credit.job_order_number
)
SELECT
    coalesce(earlier.job_order_number, later.job_order_number) AS job_order_number,
    coalesce(earlier.recruiter_name, later.recruiter_name) AS recruiter_name,
    CASE
        WHEN earlier.recruiter_name IS NULL THEN 'added'
        WHEN later.recruiter_name IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    earlier.credited_amount AS amount_before,
    later.credited_amount AS amount_after,
    coalesce(amount_after, 0) - coalesce(amount_before, 0) AS adjustment
FROM earlier FULL JOIN later
    ON earlier.job_order_number IS NOT DISTINCT FROM later.job_order_number
    AND earlier.recruiter_name = later.recruiter_name
WHERE amount_before IS DISTINCT FROM amount_after

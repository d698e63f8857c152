-- uses: submitted_credits
WITH standing AS (
    SELECT last_day(make_date(2026, month, 1)) AS month_end, source_order
    FROM range(1, 13) AS months (month), form_response
    WHERE coalesce(form_timestamp::DATE <= month_end, true)
    QUALIFY row_number() OVER (
        PARTITION BY month, job_order_number
        ORDER BY form_timestamp DESC NULLS LAST, source_order DESC
    ) = 1
)
SELECT month_end, recruiter_name, count(*) AS invoice_count, sum(credited_amount) AS credited_total
FROM standing JOIN submitted_credits USING (source_order)
WHERE reporting_year = 2026
GROUP BY ALL

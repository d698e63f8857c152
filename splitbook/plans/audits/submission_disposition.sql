-- uses: submitted_credits
SELECT
    source_order, job_order_number,
    max(source_order) FILTER (is_latest) OVER (PARTITION BY job_order_number)
        AS latest_source_order,
    CASE
        WHEN NOT is_latest THEN 'superseded'
        WHEN offer_signature_date IS NULL THEN 'no_signature_date'
        WHEN year(offer_signature_date) <> 2026 THEN 'other_year'
        WHEN fee IS NULL THEN 'unpriced'
        WHEN source_order NOT IN (SELECT source_order FROM submitted_credits) THEN 'no_active_role'
        ELSE 'credited'
    END AS disposition
FROM parsed_submissions

-- uses: submitted_roles
WITH forms AS (
    SELECT source_order, form_timestamp, invoice_amount,
        sum(if(is_active, share, 0)) AS active_share
    FROM submitted_roles
    GROUP BY ALL
)
SELECT
    form_timestamp::DATE AS submission_day,
    count(*) AS submissions,
    count(*) FILTER (invoice_amount IS NULL) AS unpriced,
    count(*) FILTER (active_share <> 1) AS invalid_splits,
    coalesce(sum(invoice_amount), 0) AS submitted_fees
FROM forms
GROUP BY ALL

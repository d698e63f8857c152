-- uses: invoice_register
WITH placements AS (
    SELECT
        *,
        trim(regexp_replace(lower(client_name), '[\pZ\t-\r\x85]+', ' ', 'g')) AS client,
        trim(regexp_replace(lower(candidate_name), '[\pZ\t-\r\x85]+', ' ', 'g')) AS candidate
    FROM invoice_register
    WHERE offer_signature_date IS NOT NULL AND client <> '' AND candidate <> ''
)
SELECT
    source_order, job_order_number, client_name, candidate_name, invoice_amount,
    lag(source_order) OVER same_people AS earlier_source_order,
    lag(job_order_number) OVER same_people AS earlier_job_order_number,
    (offer_signature_date - lag(offer_signature_date) OVER same_people)::INTEGER AS days_apart
FROM placements
WINDOW same_people AS (PARTITION BY client, candidate ORDER BY offer_signature_date, source_order)
QUALIFY days_apart <= 30

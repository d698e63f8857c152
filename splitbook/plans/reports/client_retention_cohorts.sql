-- uses: invoice_register
WITH signings AS (
    SELECT
        trim(regexp_replace(lower(client_name), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS client,
        date_trunc('quarter', offer_signature_date)::DATE AS signing_quarter,
        invoice_amount
    FROM invoice_register
    WHERE offer_signature_date IS NOT NULL AND client <> ''
), cohorts AS (
    SELECT
        client, min(signing_quarter) AS cohort_quarter,
        count(*) OVER (PARTITION BY cohort_quarter) AS size
    FROM signings
    GROUP BY client
)
SELECT
    cohort_quarter, signing_quarter,
    date_diff('quarter', cohort_quarter, signing_quarter)::INTEGER AS quarters_since_first,
    size AS cohort_clients,
    count(DISTINCT client) AS active_clients,
    active_clients / cohort_clients AS retention,
    count(*) AS invoice_count,
    sum(invoice_amount) AS invoiced_amount
FROM signings JOIN cohorts USING (client)
GROUP BY cohort_quarter, signing_quarter, size

-- What every priced submission credits to each recruiter, whether or not it is still current.
-- uses: submitted_roles
WITH credits AS (
    SELECT
        source_order, recruiter_name, job_order_number, client_name, candidate_name, inv_date,
        inv_due_date, invoice_amount, is_latest, fee,
        year(offer_signature_date) AS reporting_year,
        sum(share)::DECIMAL(19, 6) AS split_share,
        string_agg(split_description, ' | ' ORDER BY role_number) AS notes
    FROM submitted_roles
    WHERE is_active AND fee IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    round(split_share * fee, 2)::DECIMAL(38, 2) AS credited_amount,
    sum(split_share) OVER (PARTITION BY source_order) = 1 AS is_valid_split
FROM credits

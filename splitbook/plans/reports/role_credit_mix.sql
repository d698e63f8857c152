-- uses: submitted_roles
WITH held AS (
    SELECT *, share * fee AS credit,
        count(*) OVER (PARTITION BY source_order, recruiter_name) AS roles
    FROM submitted_roles
    WHERE is_latest AND is_active AND fee IS NOT NULL AND year(offer_signature_date) = 2026
)
SELECT
    recruiter_name,
    count(DISTINCT source_order) AS invoice_count,
    count(DISTINCT source_order) FILTER (roles > 1) AS multi_role_invoices,
    round(sum(if(role_number = 1, credit, 0)), 2) AS agreement_job_order_amount,
    round(sum(if(role_number = 2, credit, 0)), 2) AS account_manager_amount,
    round(sum(if(role_number = 3, credit, 0)), 2) AS working_candidate_amount,
    round(sum(if(role_number = 4, credit, 0)), 2) AS candidate_ownership_amount,
    round(sum(if(role_number = 5, credit, 0)), 2) AS researcher_amount
FROM held
GROUP BY ALL

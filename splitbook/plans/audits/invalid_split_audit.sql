-- uses: submitted_roles
SELECT
    source_order, job_order_number, client_name, invoice_amount,
    sum(if(is_active, share, 0))::DECIMAL(19, 6) AS active_share,
    sum(if(share > 0 AND NOT is_named, share, 0))::DECIMAL(19, 6) AS unnamed_share,
    CASE WHEN active_share = 0 THEN 'no_active_role' WHEN active_share < 1 THEN 'under'
        ELSE 'over' END
        AS issue,
    round((active_share - 1) * fee, 2)::DECIMAL(38, 2) AS misallocated_amount
FROM submitted_roles
WHERE is_latest AND fee IS NOT NULL AND year(offer_signature_date) = 2026
GROUP BY source_order, job_order_number, client_name, invoice_amount, fee
HAVING active_share <> 1

-- uses: invoice_register, tiered_commission_flat, secondary_override
WITH commissions AS (
    SELECT source_order, sum(commission_amount) AS cost,
        count(*) - count(commission_amount) AS unrated
    FROM tiered_commission_flat
    GROUP BY ALL
), overrides AS (
    SELECT source_order, sum(override_amount) AS cost FROM secondary_override GROUP BY ALL
)
SELECT
    source_order, job_order_number, client_name, invoice_amount,
    coalesce(commissions.cost, 0) AS commission_cost,
    coalesce(overrides.cost, 0) AS override_cost,
    coalesce(unrated, 0) AS unrated_credits,
    invoice_amount - commission_cost - override_cost AS margin
FROM invoice_register
LEFT JOIN commissions USING (source_order)
LEFT JOIN overrides USING (source_order)
WHERE year(offer_signature_date) = 2026

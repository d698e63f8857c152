-- uses: tiered_commission_flat, tiered_commission_marginal
SELECT
    recruiter_name,
    sum(flat.credited_amount) AS credited_total,
    coalesce(sum(flat.commission_amount), 0) AS flat_total,
    coalesce(sum(marginal.commission_amount), 0) AS marginal_total,
    flat_total - marginal_total AS difference
FROM tiered_commission_flat AS flat
JOIN tiered_commission_marginal AS marginal USING (source_order, recruiter_name)
GROUP BY recruiter_name

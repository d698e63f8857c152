-- uses: payout_ledger
WITH details AS (
    SELECT
        'commission' AS payout_type, source_order, recruiter_name, client_name, candidate_name,
        inv_due_date, invoice_amount, split_share, flat.credited_amount, running_credited,
        commission_percentage, date_received, dates.guarantee_period_end, notes
    FROM tiered_commission_flat AS flat
    JOIN commission_pay_dates AS dates USING (source_order, recruiter_name)
    JOIN submitted_credits USING (source_order, recruiter_name)
)
SELECT
    event_date, job_order_number, client_name AS company, candidate_name, recruiter_name,
    inv_due_date AS due_date, invoice_amount, split_share AS deal_split_percent,
    credited_amount AS commissionable_sales, running_credited AS total_sales_ytd,
    commission_percentage AS comm_percent, commission_amount, bonus_amount, date_received,
    details.guarantee_period_end, date_paid, coalesce(notes, bonus_plan) AS notes, is_valid_split
FROM payout_ledger LEFT JOIN details USING (payout_type, source_order, recruiter_name)

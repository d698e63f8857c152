-- uses: draw_netting, secondary_override
WITH parts (recruiter_name, pay_date, commission, bonus, override, advance) AS (
    SELECT recruiter_name, date_paid, commission_amount, bonus_amount, 0, 0 FROM payout_ledger
    UNION ALL
    SELECT secondary_recruiter_name, date_paid, 0, 0, override_amount, 0
    FROM secondary_override JOIN commission_pay_dates USING (source_order, recruiter_name)
    UNION ALL
    SELECT recruiter_name, pay_date, 0, 0, 0, closing_balance - opening_balance FROM draw_netting
), emails AS (
    SELECT DISTINCT ON (primary_employee__name)
        primary_employee__name AS recruiter_name, primary_employee_email AS recruiter_email
    FROM config_commission_relationship
    ORDER BY effective_from DESC NULLS LAST, source_order DESC
)
SELECT
    recruiter_name, pay_date, recruiter_email,
    coalesce(sum(commission), 0) AS commission_total,
    coalesce(sum(bonus), 0) AS bonus_total,
    sum(override) AS override_total,
    sum(advance) AS draw_adjustment,
    commission_total + bonus_total + override_total + draw_adjustment AS net_pay
FROM parts LEFT JOIN emails USING (recruiter_name)
WHERE pay_date IS NOT NULL
GROUP BY recruiter_name, pay_date, recruiter_email

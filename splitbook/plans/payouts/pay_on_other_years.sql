-- The commissions and overrides on deals signed in other years, and the days they fall due.
-- uses: submitted_credits
WITH credits AS (
    SELECT
        *,
        sum(credited_amount) OVER (
            PARTITION BY reporting_year, recruiter_name ORDER BY inv_date NULLS FIRST
        ) AS running_credited,
        (
            SELECT max(effective_from) FROM config_commission
            WHERE employee_name = recruiter_name AND effective_from <= inv_date
        ) AS schedule_date,
        (
            SELECT max(effective_from) FROM config_commission_relationship
            WHERE primary_employee__name = recruiter_name AND effective_from <= inv_date
        ) AS rule_date
    FROM submitted_credits
    WHERE is_latest AND reporting_year <> 2026
), terms AS (
    SELECT
        *,
        (
            SELECT commission_percentage FROM config_commission AS tier
            WHERE employee_name = recruiter_name AND effective_from = schedule_date
                AND coalesce(lower_amount, 0) <= running_credited
                AND coalesce(running_credited < higher_amount, true)
            ORDER BY coalesce(lower_amount, 0) DESC, tier.source_order DESC LIMIT 1
        ) AS rate,
        (
            SELECT coalesce(max(commission_hold_days), 0) FROM config_commission_relationship
            WHERE primary_employee__name = recruiter_name AND effective_from = rule_date
        ) AS hold_days,
        (
            SELECT max(payment_received_date)::DATE FROM form_payment AS receipt
            WHERE receipt.job_order_number = credits.job_order_number
                AND employee__name = recruiter_name
        ) AS received
    FROM credits
), dated AS (
    SELECT
        *,
        greatest(
            received,
            CASE WHEN hold_days BETWEEN DATE '0001-01-01' - inv_date AND DATE '9999-12-31' - inv_date
                THEN inv_date + hold_days
            END
        ) AS due
    FROM terms
)
SELECT due, round(credited_amount * rate, 2)::DECIMAL(38, 2) AS amount FROM dated
UNION ALL
SELECT due, round(credited_amount * commission_rate, 2)::DECIMAL(38, 2)
FROM dated JOIN config_commission_relationship AS rule
    ON primary_employee__name = recruiter_name AND effective_from = rule_date
WHERE commission_rate IS NOT NULL AND secondary_employee_name <> recruiter_name
    AND regexp_matches(secondary_employee_name, '[^\pZ\t-\r\x85]')
QUALIFY rule.source_order = max(rule.source_order) OVER (
    PARTITION BY dated.source_order, recruiter_name, secondary_employee_name
)

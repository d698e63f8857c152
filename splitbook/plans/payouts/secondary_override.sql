-- uses: credit_rules
SELECT
    source_order, recruiter_name, secondary_employee_name AS secondary_recruiter_name,
    job_order_number, inv_date, credited_amount, commission_rate,
    round(commission_rate * credited_amount, 2)::DECIMAL(38, 2) AS override_amount
FROM credit_rules
WHERE commission_rate IS NOT NULL AND secondary_employee_name <> recruiter_name
    AND regexp_matches(secondary_employee_name, '[^\pZ\t-\r\x85]')
QUALIFY rule_order = max(rule_order) OVER (
    PARTITION BY source_order, recruiter_name, secondary_employee_name
)

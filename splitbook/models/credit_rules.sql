-- Each of the year's credits with every relationship row in force on its invoice date.
-- uses: credited_sales
SELECT
    credit.*, rule.source_order AS rule_order, secondary_employee_name, commission_rate,
    commission_hold_days
FROM credited_sales AS credit
LEFT JOIN config_commission_relationship AS rule
    ON primary_employee__name = recruiter_name AND effective_from <= inv_date
QUALIFY rank() OVER (
    PARTITION BY credit.source_order, recruiter_name ORDER BY effective_from DESC
) = 1

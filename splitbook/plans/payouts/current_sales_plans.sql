-- The latest version of each complete bonus plan with a threshold.
SELECT * RENAME (source_order AS plan_source_order, employee_name AS recruiter_name)
FROM config_bonus
WHERE COLUMNS(['employee_name', 'bonus_start_date', 'bonus_threshold', 'bonus_amount']) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY employee_name, bonus_plan, bonus_start_date
    ORDER BY effective_from DESC NULLS LAST, source_order DESC
) = 1

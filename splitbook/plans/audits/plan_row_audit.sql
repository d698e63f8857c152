-- uses: plan_sheet_rows
SELECT source_table, source_order, employee_name, issue
FROM plan_sheet_rows, LATERAL (VALUES
    ('no_name', NOT is_named),
    ('no_effective_date', effective_from IS NULL),
    ('no_start_date', source_table = 'config_bonus' AND bonus_start_date IS NULL),
    ('no_start_date', source_table = 'config_draw' AND draw_start_date IS NULL),
    ('ends_before_start', bonus_end_date < bonus_start_date OR draw_end_date < draw_start_date),
    ('no_amount', source_table = 'config_bonus' AND bonus_amount IS NULL),
    ('no_amount', source_table = 'config_draw' AND draw_amount IS NULL),
    ('negative_amount', bonus_amount < 0 OR draw_amount < 0 OR draw_max < 0 OR balance_owed < 0),
    ('debt_above_cap', balance_owed > draw_max),
    ('empty_range', higher_amount <= coalesce(lower_amount, 0)),
    ('no_rate', source_table = 'config_commission' AND commission_percentage IS NULL),
    ('no_rate', has_secondary AND commission_rate IS NULL),
    ('rate_out_of_range', commission_percentage NOT BETWEEN 0 AND 1),
    ('rate_out_of_range', commission_rate NOT BETWEEN 0 AND 1),
    ('negative_hold', commission_hold_days < 0),
    ('own_secondary', has_secondary AND secondary_employee_name = employee_name)
) AS issues (issue, applies)
WHERE applies

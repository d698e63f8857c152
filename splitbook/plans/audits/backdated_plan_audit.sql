-- uses: plan_sheet_rows, config_validity_periods, submitted_credits
WITH logs AS (
    SELECT 'config_bonus' AS source_table, * FROM config_bonus_log
    UNION ALL SELECT 'config_commission', * FROM config_commission_log
    UNION ALL SELECT 'config_commission_relationship', * FROM config_commission_relationship_log
    UNION ALL SELECT 'config_draw', * FROM config_draw_log
), entered AS (
    SELECT source_table, employee_name, effective_from, min(entered_at)::DATE AS entered_on
    FROM plan_sheet_rows JOIN logs USING (source_table, source_order)
    GROUP BY ALL
), late AS (
    SELECT entered.*, least(entered_on - 1, valid_through) AS missed_through
    FROM entered JOIN config_validity_periods USING (source_table, employee_name, effective_from)
    WHERE entered_on > effective_from
)
SELECT
    late.*,
    len(list_filter(
        generate_series(effective_from, missed_through, INTERVAL 1 DAY),
        lambda missed: day(missed) = 15 OR missed = last_day(missed)
    )) AS runs_missed,
    count(recruiter_name) AS invoice_count,
    coalesce(sum(credited_amount), 0) AS credited_total
FROM late LEFT JOIN (FROM submitted_credits WHERE is_latest)
    ON recruiter_name = employee_name AND inv_date BETWEEN effective_from AND missed_through
GROUP BY source_table, employee_name, effective_from, entered_on, missed_through

-- The 24 checks, each with the list of all values in its column.
-- uses: stage_form_response, stage_form_activity, stage_form_payment, stage_config_bonus
-- uses: stage_config_commission, stage_config_relationship, stage_config_draw
-- uses: invoice_detail, fact_commission_payout
WITH model_keys (model, column_name, cells) AS (
    SELECT 'stage_form_response', 'form_response_pk', list(form_response_pk)
    FROM stage_form_response
    UNION ALL
    SELECT 'stage_form_activity', 'form_activity_pk', list(form_activity_pk)
    FROM stage_form_activity
    UNION ALL
    SELECT 'stage_form_payment', 'form_payment_pk', list(form_payment_pk) FROM stage_form_payment
    UNION ALL
    SELECT 'stage_config_bonus', 'config_bonus_pk', list(config_bonus_pk) FROM stage_config_bonus
    UNION ALL
    SELECT 'stage_config_commission', 'config_commission_pk', list(config_commission_pk)
    FROM stage_config_commission
    UNION ALL
    SELECT
        'stage_config_relationship', 'config_commission_relationship_pk',
        list(config_commission_relationship_pk)
    FROM stage_config_relationship
    UNION ALL
    SELECT 'stage_config_draw', 'config_draw_pk', list(config_draw_pk) FROM stage_config_draw
    UNION ALL
    SELECT 'invoice_detail', 'invoice_detail_pk', list(invoice_detail_pk) FROM invoice_detail
    UNION ALL
    SELECT 'commission_summary', 'commission_pk', list(commission_pk) FROM commission_summary
    UNION ALL
    SELECT 'fact_commission_payout', 'commission_pk', list(commission_pk)
    FROM fact_commission_payout
    UNION ALL
    SELECT 'dim_date', 'date_day', list(strftime(day, '%Y-%m-%d'))
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (day)
)
SELECT *, unnest(['unique', 'not_null']) AS check_name FROM model_keys
UNION ALL
SELECT 'invoice_detail', 'form_response_pk', list(form_response_pk), 'not_null' FROM invoice_detail
UNION ALL
SELECT 'fact_commission_payout', 'recruiter_name', list(recruiter_name), 'not_null'
FROM fact_commission_payout

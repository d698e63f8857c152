-- Every row of every sheet, as the list of its column names and the list of its cells as text.
SELECT
    'form_response' AS source_table, source_order,
    [UNPACK(alias(COLUMNS(*)))] AS column_names, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
FROM form_response
UNION ALL
SELECT 'form_activity', source_order, [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM form_activity
UNION ALL
SELECT 'form_payment', source_order, [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM form_payment
UNION ALL
SELECT 'config_bonus', source_order, [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM config_bonus
UNION ALL
SELECT 'config_commission', source_order, [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM config_commission
UNION ALL
SELECT
    'config_commission_relationship', source_order,
    [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM config_commission_relationship
UNION ALL
SELECT 'config_draw', source_order, [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
FROM config_draw

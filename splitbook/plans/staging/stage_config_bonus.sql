SELECT
    md5('config_bonus-' || row_number() OVER sheet) AS config_bonus_pk,
    * EXCLUDE (source_order),
    'config_bonus' AS source_key, row_number() OVER sheet AS source_row_number
FROM config_bonus
WINDOW sheet AS (ORDER BY source_order)

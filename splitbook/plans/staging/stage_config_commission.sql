SELECT
    md5('config_commission-' || row_number() OVER sheet) AS config_commission_pk,
    * EXCLUDE (source_order),
    'config_commission' AS source_key, row_number() OVER sheet AS source_row_number
FROM config_commission
WINDOW sheet AS (ORDER BY source_order)

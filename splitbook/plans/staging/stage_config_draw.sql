SELECT
    md5('config_draw-' || row_number() OVER sheet) AS config_draw_pk,
    * EXCLUDE (source_order),
    'config_draw' AS source_key, row_number() OVER sheet AS source_row_number
FROM config_draw
WINDOW sheet AS (ORDER BY source_order)

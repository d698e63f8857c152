-- uses: sheet_cells
WITH counts AS (
    SELECT source_table, column_name, cell, count(*) AS n
    FROM (
        SELECT source_table, unnest(column_names) AS column_name, unnest(cells) AS cell
        FROM sheet_cells
    )
    GROUP BY ALL
), declared AS (
    SELECT table_name AS source_table, column_name FROM information_schema.columns
    WHERE table_name IN (
        'form_response', 'form_activity', 'form_payment',
        'config_bonus', 'config_commission', 'config_commission_relationship', 'config_draw'
    )
)
SELECT
    source_table, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_count,
    coalesce(sum(n) FILTER (NOT regexp_matches(cell, '[^\pZ\t-\r\x85]')), 0)::BIGINT AS blank_count,
    coalesce(sum(n) FILTER (
        regexp_matches(cell, '[^\pZ\t-\r\x85]')
            AND regexp_matches(cell, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$')
    ), 0)::BIGINT AS padded_count
FROM declared LEFT JOIN counts USING (source_table, column_name)
GROUP BY ALL

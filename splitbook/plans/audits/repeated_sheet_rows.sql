-- uses: sheet_cells
SELECT
    source_table, source_order, min(source_order) OVER equal_rows AS first_source_order,
    count(*) OVER equal_rows AS copies
FROM sheet_cells
WINDOW equal_rows AS (PARTITION BY source_table, cells[2:])
QUALIFY source_order > first_source_order

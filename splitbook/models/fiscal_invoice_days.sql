-- Each invoice date in the 4-5-4 calendar whose years end on the Saturday nearest 31 January.
-- uses: invoice_register
WITH year_ends AS (
    SELECT ending_year, (make_date(ending_year, 1, 28) + shift::INTEGER) AS last_day
    FROM range(0, 10001) AS years (ending_year), range(7) AS shifts (shift)
    WHERE dayofweek(last_day) = 6
), weeks AS (
    SELECT inv_date, ending_year AS fiscal_year, (inv_date - last_day - 1) // 7 + 1 AS week
    FROM (SELECT DISTINCT inv_date FROM invoice_register) ASOF JOIN year_ends ON inv_date > last_day
), periods AS (
    SELECT
        unnest(range(1, 13)) AS period,
        unnest([1, 5, 10, 14, 18, 23, 27, 31, 36, 40, 44, 49]) AS first_week
)
SELECT
    inv_date,
    fiscal_year::INTEGER AS fiscal_year,
    week::INTEGER AS fiscal_week_of_year,
    (week - first_week + 1)::INTEGER AS fiscal_week_of_period,
    period::INTEGER AS fiscal_period_number,
    ((period + 2) // 3)::INTEGER AS fiscal_quarter_number
FROM weeks ASOF JOIN periods ON week >= first_week

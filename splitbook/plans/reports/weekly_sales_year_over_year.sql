-- uses: invoice_register
WITH weeks AS (
    SELECT DISTINCT day::DATE - dayofweek(day)::INTEGER AS week_start_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (day)
)
SELECT
    *,
    CASE WHEN prior_year_amount > 0
        THEN (invoiced_amount - prior_year_amount) / prior_year_amount END
        AS growth
FROM weeks, LATERAL (
    SELECT count(*) AS invoice_count, coalesce(sum(invoice_amount), 0) AS invoiced_amount
    FROM invoice_register WHERE inv_date BETWEEN week_start_date AND week_start_date + 6
), LATERAL (
    SELECT count(*) AS prior_year_count, coalesce(sum(invoice_amount), 0) AS prior_year_amount
    FROM invoice_register WHERE inv_date BETWEEN week_start_date - 364 AND week_start_date - 358
)

-- uses: fiscal_invoice_days
WITH days AS (
    SELECT
        inv_date AS day, count(*) AS invoice_count, sum(invoice_amount) AS invoiced_amount,
        (day - INTERVAL 1 YEAR)::DATE AS year_ago, day - 364 AS weeks_ago
    FROM invoice_register
    WHERE inv_date IS NOT NULL
    GROUP BY inv_date
)
SELECT
    day AS date_day, invoice_count, invoiced_amount,
    day - 1 AS prior_date_day, day + 1 AS next_date_day,
    year_ago AS prior_year_date_day, weeks_ago AS prior_year_over_year_date_day,
    dayofweek(day)::INTEGER + 1 AS day_of_week, isodow(day)::INTEGER AS day_of_week_iso,
    dayname(day) AS day_of_week_name, left(dayname(day), 3) AS day_of_week_name_short,
    dayofmonth(day)::INTEGER AS day_of_month, dayofyear(day)::INTEGER AS day_of_year,
    day - day_of_week + 1 AS week_start_date, week_start_date + 6 AS week_end_date,
    strftime(day, '%U')::INTEGER AS week_of_year,
    day - day_of_week_iso + 1 AS iso_week_start_date, iso_week_start_date + 6 AS iso_week_end_date,
    weekofyear(day)::INTEGER AS iso_week_of_year,
    week_start_date - 364 AS prior_year_week_start_date,
    week_end_date - 364 AS prior_year_week_end_date,
    strftime(weeks_ago, '%U')::INTEGER AS prior_year_week_of_year,
    iso_week_start_date - 364 AS prior_year_iso_week_start_date,
    iso_week_end_date - 364 AS prior_year_iso_week_end_date,
    weekofyear(weeks_ago)::INTEGER AS prior_year_iso_week_of_year,
    month(day)::INTEGER AS month_of_year,
    monthname(day) AS month_name, left(monthname(day), 3) AS month_name_short,
    date_trunc('month', day)::DATE AS month_start_date, last_day(day) AS month_end_date,
    date_trunc('month', year_ago)::DATE AS prior_year_month_start_date,
    last_day(year_ago) AS prior_year_month_end_date,
    quarter(day)::INTEGER AS quarter_of_year,
    date_trunc('quarter', day)::DATE AS quarter_start_date,
    (quarter_start_date + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end_date,
    year(day)::INTEGER AS year_number, make_date(year(day), 1, 1) AS year_start_date,
    make_date(year(day), 12, 31) AS year_end_date,
    fiscal.* EXCLUDE (inv_date),
    (fiscal_period_number - 1) % 3 + 1 AS fiscal_period_of_quarter,
    if(day_of_month <= 15, month_start_date + 14, month_end_date) AS pay_date,
    if(day_of_month <= 15, month_start_date, month_start_date + 15) AS pay_cycle_start,
    pay_date AS pay_cycle_end,
    list_min([
        each FOR each IN [month_start_date + 14, month_end_date, month_end_date + 15] IF each > day
    ]) AS next_pay_date
FROM days JOIN fiscal_invoice_days AS fiscal ON inv_date = day

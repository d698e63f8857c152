-- The 24 payroll dates of the reporting year.
SELECT unnest([make_date(2026, month, 15), last_day(make_date(2026, month, 15))]) AS pay_date
FROM range(1, 13) AS months (month)

-- uses: paid_invoices
WITH months AS (
    SELECT make_date(2026, month, 1) AS month_start, last_day(month_start) AS month_end
    FROM range(1, 13) AS numbers (month)
), invoices AS (
    SELECT *, if(paid_on < inv_date, inv_date, paid_on) AS settled_on
    FROM paid_invoices
    WHERE inv_date IS NOT NULL
)
SELECT
    client_name, month_end,
    sum(if(inv_date < month_start AND coalesce(settled_on >= month_start, true), invoice_amount, 0))
        AS opening_balance,
    sum(if(inv_date BETWEEN month_start AND month_end, invoice_amount, 0)) AS invoiced,
    sum(if(settled_on BETWEEN month_start AND month_end, invoice_amount, 0)) AS collected,
    sum(if(inv_date <= month_end AND coalesce(settled_on > month_end, true), invoice_amount, 0))
        AS closing_balance
FROM invoices, months
GROUP BY client_name, month_end

-- The fact's rows for every reporting year.
-- uses: reported_roles
WITH credits AS (
    SELECT
        md5(form_response_pk || '-' || recruiter_name) AS commission_pk, reporting_year,
        form_response_pk, recruiter_name, inv_date, job_order_number, client_name AS company,
        candidate_name, inv_due_date, invoice_amount AS commissionable_sales,
        sum(share)::DECIMAL(19, 6) AS invoice_split_commissions_percent,
        round(sum(share * fee), 2)::DECIMAL(38, 2) AS invoice_split_commissions_amount,
        string_agg(split_description, ' | ' ORDER BY role_number) AS notes
    FROM reported_roles
    GROUP BY ALL
)
SELECT
    *,
    sum(commissionable_sales) OVER so_far AS total_sales_ytd,
    sum(invoice_split_commissions_amount) OVER so_far AS total_commission_ytd
FROM credits
WINDOW so_far AS (PARTITION BY reporting_year, recruiter_name ORDER BY inv_date NULLS FIRST)

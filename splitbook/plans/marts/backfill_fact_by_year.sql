-- uses: fact_of_all_years
SELECT
    commission_pk, reporting_year, recruiter_name, job_order_number, inv_date, commissionable_sales,
    invoice_split_commissions_percent, invoice_split_commissions_amount, total_sales_ytd,
    total_commission_ytd
FROM fact_of_all_years

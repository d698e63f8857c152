-- uses: credited_sales, fact_commission_payout
WITH listed AS (
    SELECT
        primary_employee__name AS recruiter_name, count(*) AS relationship_rows,
        count(DISTINCT primary_employee_email) AS distinct_emails
    FROM config_commission_relationship
    GROUP BY ALL
), correct AS (
    SELECT recruiter_name, count(*) AS invoice_count, sum(credited_amount) AS correct_amount
    FROM credited_sales
    GROUP BY ALL
), reported AS (
    SELECT recruiter_name, sum(invoice_split_commissions_amount) AS reported_amount
    FROM fact_commission_payout
    GROUP BY ALL
)
SELECT *, reported_amount - correct_amount AS overstatement
FROM listed JOIN correct USING (recruiter_name) JOIN reported USING (recruiter_name)
WHERE relationship_rows > 1

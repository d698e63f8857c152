-- Each of the year's credits with the date of the commission schedule in force, if any.
-- uses: credited_sales
SELECT
    *,
    (
        SELECT max(effective_from) FROM config_commission
        WHERE employee_name = recruiter_name AND effective_from <= inv_date
    ) AS schedule_date
FROM credited_sales

-- uses: stage_form_activity, activity_bonus
WITH awards AS (
    SELECT
        activity_bonus_recipient AS recruiter_name,
        date_trunc('month', activity_bonus_month)::DATE AS bonus_month,
        count(*) AS times_listed
    FROM stage_form_activity
    WHERE activity_bonus_recipient <> '' AND activity_bonus_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN recruiter_name IN (SELECT employee_name FROM config_bonus) THEN 'no_plan_for_month'
        ELSE 'unknown_name'
    END AS reason
FROM awards ANTI JOIN activity_bonus USING (recruiter_name, bonus_month)

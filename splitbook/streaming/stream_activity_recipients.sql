-- uses: stage_form_activity
SELECT DISTINCT
    activity_bonus_recipient AS recruiter_name,
    date_trunc('month', activity_bonus_month)::DATE AS bonus_month
FROM stage_form_activity
WHERE activity_bonus_recipient <> '' AND activity_bonus_month IS NOT NULL

-- as of: 2026-06-30
-- uses: draw_netting
WITH in_force AS (
    SELECT DISTINCT ON (employee_name) employee_name, balance_owed
    FROM config_draw
    WHERE employee_name IS NOT NULL
    ORDER BY effective_from DESC NULLS LAST, source_order DESC
), owed AS (
    SELECT
        employee_name AS recruiter_name,
        max(pay_date) AS last_pay_date,
        sum(greatest(closing_balance - opening_balance, 0)) AS advanced,
        sum(greatest(opening_balance - closing_balance, 0)) AS repaid,
        coalesce(last(closing_balance ORDER BY pay_date), balance_owed, 0) AS balance
    FROM in_force LEFT JOIN draw_netting
        ON recruiter_name = employee_name AND pay_date <= DATE '2026-06-30'
    GROUP BY employee_name, balance_owed
), covered AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(commission_amount), 0) + coalesce(sum(bonus_amount), 0)
            FROM payout_ledger AS payout
            WHERE payout.recruiter_name = owed.recruiter_name
                AND event_date <= DATE '2026-06-30' AND date_paid > DATE '2026-06-30'
        ) AS held_pay
    FROM owed
)
SELECT *, greatest(least(balance, balance - held_pay), 0) AS uncovered
FROM covered

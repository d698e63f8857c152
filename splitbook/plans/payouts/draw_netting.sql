-- uses: payout_ledger, payroll_dates
WITH RECURSIVE draws AS (
    SELECT * FROM config_draw
    WHERE employee_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_name ORDER BY effective_from DESC NULLS LAST, source_order DESC
    ) = 1
), cycles AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY employee_name ORDER BY pay_date) AS step,
        (
            SELECT coalesce(sum(commission_amount), 0) + coalesce(sum(bonus_amount), 0)
            FROM payout_ledger WHERE recruiter_name = employee_name AND date_paid = pay_date
        ) AS earned
    FROM draws, payroll_dates
    WHERE pay_date >= draw_start_date AND coalesce(pay_date <= draw_end_date, true)
), balances AS (
    SELECT employee_name, 0::BIGINT AS step, coalesce(balance_owed, 0)::DECIMAL(38, 2) AS balance
    FROM draws
    UNION ALL
    SELECT
        cycles.employee_name, cycles.step,
        least(
            greatest(balance + coalesce(draw_amount, 0) - earned, 0),
            if(draw_max IS NULL, NULL, greatest(draw_max, balance))
        )
    FROM balances JOIN cycles
        ON cycles.employee_name = balances.employee_name AND cycles.step = balances.step + 1
)
SELECT
    cycles.employee_name AS recruiter_name, pay_date, earned, opening.balance AS opening_balance,
    closing.balance AS closing_balance, earned + closing.balance - opening.balance AS net_pay
FROM cycles
JOIN balances AS closing USING (employee_name, step)
JOIN balances AS opening
    ON opening.employee_name = cycles.employee_name AND opening.step = cycles.step - 1

-- The first name spreads along the links until nothing changes.
-- uses: recruiter_split_partners
WITH RECURSIVE sales AS (
    SELECT recruiter_name, sum(credited_amount) AS total FROM credited_sales GROUP BY ALL
), links AS MATERIALIZED (
    SELECT unnest([recruiter_a, recruiter_b]) AS here, unnest([recruiter_b, recruiter_a]) AS there
    FROM recruiter_split_partners
    WHERE shared_invoices >= 3
), teams (recruiter_name, team_name) USING KEY (recruiter_name) AS (
    SELECT recruiter_name, recruiter_name FROM sales
    UNION ALL
    SELECT there, min(moved.team_name)
    FROM teams AS moved
    JOIN links ON here = moved.recruiter_name
    JOIN recurring.teams AS known ON known.recruiter_name = there
        AND known.team_name > moved.team_name
    GROUP BY there
)
SELECT
    recruiter_name, team_name, count(*) OVER team AS team_size,
    sum(total) OVER team AS team_credited
FROM teams JOIN sales USING (recruiter_name)
WINDOW team AS (PARTITION BY team_name)

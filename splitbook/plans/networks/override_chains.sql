-- A breadth-first search from every recruiter.
WITH RECURSIVE current_rows AS (
    SELECT primary_employee__name AS below, secondary_employee_name AS above
    FROM config_commission_relationship
    WHERE effective_from <= DATE '2026-06-30'
    QUALIFY effective_from = max(effective_from) OVER (PARTITION BY primary_employee__name)
), links AS (
    SELECT DISTINCT * FROM current_rows
    WHERE below <> above AND regexp_matches(COLUMNS(*), '[^\pZ\t-\r\x85]')
), paths (recruiter_name, upline_name, distance) USING KEY (recruiter_name, upline_name) AS (
    SELECT below, above, 1 FROM links
    UNION ALL
    SELECT DISTINCT step.recruiter_name, above, step.distance + 1
    FROM paths AS step
    JOIN links ON below = step.upline_name
    ANTI JOIN recurring.paths AS seen
        ON seen.recruiter_name = step.recruiter_name AND seen.upline_name = above
    WHERE above <> step.recruiter_name
)
SELECT paths.*, back.distance IS NOT NULL AS in_loop
FROM paths LEFT JOIN paths AS back
    ON back.recruiter_name = paths.upline_name AND back.upline_name = paths.recruiter_name

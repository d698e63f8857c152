-- uses: override_chains, credited_sales
WITH sales AS (
    SELECT recruiter_name, sum(credited_amount) AS total FROM credited_sales GROUP BY ALL
)
SELECT
    upline_name AS recruiter_name, count(*) FILTER (distance = 1) AS direct_count,
    count(*) AS downline_count, max(distance) AS max_depth,
    coalesce(max(own.total), 0) AS own_credited, coalesce(sum(below.total), 0) AS downline_credited
FROM override_chains AS chain
LEFT JOIN sales AS below ON below.recruiter_name = chain.recruiter_name
LEFT JOIN sales AS own ON own.recruiter_name = upline_name
GROUP BY upline_name

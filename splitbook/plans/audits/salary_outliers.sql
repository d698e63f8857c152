-- uses: parsed_submissions
WITH salaries AS (
    SELECT
        source_order, job_order_number,
        trim(regexp_replace(lower(position_title), '[\pZ\t-\r\x85]+', ' ', 'g')) AS title_key,
        candidate_s_base_salary AS salary
    FROM parsed_submissions
    WHERE is_latest AND fee IS NOT NULL AND title_key <> ''
), titles AS (
    SELECT
        title_key, list_sort(list(salary))[(count(*) + 1) // 2] AS median_salary,
        count(*) AS peer_count
    FROM salaries
    GROUP BY title_key
)
SELECT
    *,
    CASE WHEN salary > 3 * median_salary THEN 'high' WHEN 3 * salary < median_salary THEN 'low' END
        AS direction
FROM salaries JOIN titles USING (title_key)
WHERE peer_count >= 10 AND direction IS NOT NULL

-- The best-placed spelling spreads along the links until nothing changes.
WITH RECURSIVE uses AS (
    SELECT
        client_name,
        trim(regexp_replace(lower(client_name), '[\pZ\t-\r\x85]+', ' ', 'g')) AS company,
        trim(regexp_replace(lower(remit_client_billing_), '[\pZ\t-\r\x85]+', ' ', 'g')) AS email,
        count(*) AS n
    FROM form_response
    WHERE company <> ''
    GROUP BY ALL
), spellings AS (
    SELECT client_name, sum(n) AS total,
        row_number() OVER (ORDER BY total DESC, client_name) AS place
    FROM uses
    GROUP BY client_name
), links AS MATERIALIZED (
    SELECT a.client_name AS here, b.client_name AS there FROM uses AS a
    JOIN uses AS b USING (company)
    UNION
    SELECT a.client_name, b.client_name FROM uses AS a JOIN uses AS b USING (email)
    WHERE contains(email, '@')
), members (client_name, best) USING KEY (client_name) AS (
    SELECT client_name, place FROM spellings
    UNION ALL
    SELECT there, min(moved.best)
    FROM members AS moved
    JOIN links ON here = moved.client_name
    JOIN recurring.members AS known ON known.client_name = there AND known.best > moved.best
    GROUP BY there
)
SELECT
    client_name, arg_min(client_name, place) OVER account AS group_name,
    count(*) OVER account AS spelling_count, (sum(total) OVER account)::BIGINT AS group_submissions
FROM members JOIN spellings USING (client_name)
WINDOW account AS (PARTITION BY best)

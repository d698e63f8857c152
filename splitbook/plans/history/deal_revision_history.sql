WITH versions AS (
    SELECT
        source_order, job_order_number, form_timestamp, email_address,
        [UNPACK(alias(COLUMNS(* EXCLUDE (source_order, form_timestamp, email_address))))]
            AS questions,
        [UNPACK(COLUMNS(* EXCLUDE (source_order, form_timestamp, email_address))::VARCHAR)]
            AS answers
    FROM form_response
), ordered AS (
    SELECT
        *,
        row_number() OVER job AS revision_number,
        lead(form_timestamp) OVER job AS valid_to,
        lead(source_order) OVER job IS NULL AS is_current,
        lag(answers) OVER job AS old_answers
    FROM versions
    WINDOW job AS (PARTITION BY job_order_number ORDER BY form_timestamp NULLS FIRST, source_order)
)
SELECT
    source_order, job_order_number, revision_number, form_timestamp AS valid_from, valid_to,
    is_current, email_address AS changed_by,
    CASE WHEN revision_number > 1 THEN coalesce(
        list_string_agg(
            list_filter(questions, lambda name, i: answers[i] IS DISTINCT FROM old_answers[i])
        ),
        ''
    ) END AS changed_columns
FROM ordered

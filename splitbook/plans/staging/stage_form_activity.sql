WITH entries AS (
    SELECT *, row_number() OVER (ORDER BY source_order, place) AS source_row_number
    FROM form_activity,
        unnest(string_split(activity_bonus_recipient_s__, ','))
            WITH ORDINALITY AS list (entry, place)
)
SELECT
    md5('form_activity-' || source_row_number) AS form_activity_pk,
    form_timestamp AS last_modified, email_address AS last_modified_by, activity_bonus_month,
    regexp_replace(entry, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS activity_bonus_recipient,
    'form_activity' AS source_key, source_row_number
FROM entries
WHERE form_timestamp > TIMESTAMP '2026-01-01 00:00:00'

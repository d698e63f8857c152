-- uses: parsed_submissions
SELECT column_name, raw_value, count(*) AS submissions, days AS term_days, parsed_share,
    is_understood
FROM parsed_submissions, LATERAL (VALUES
    ('invoice_payment_terms', invoice_payment_terms, term_days, NULL, term_days IS NOT NULL),
    (
        'candidate_ownership_percentage_', candidate_ownership_percentage_, NULL, ownership_share,
        ownership_share IS NOT NULL
    ),
    (
        'reference_date_for_terms', reference_date_for_terms, NULL, NULL,
        reference_date_for_terms IN ('Work Start Date', 'Offer Signature Date')
    )
) AS answers (column_name, raw_value, days, parsed_share, is_understood)
WHERE raw_value IS NOT NULL
GROUP BY ALL

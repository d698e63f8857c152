-- The five credit roles of every submission.
-- uses: parsed_submissions
SELECT
    *,
    coalesce(regexp_matches(recruiter_name, '[^\pZ\t-\r\x85]'), false) AS is_named,
    coalesce(share > 0, false) AND is_named AS is_active,
    round(share * 100, 1)::VARCHAR || '% credit — ' || credit_role AS split_description
FROM parsed_submissions, LATERAL (VALUES
    (1, 'Agreement/Job Order', agreement_job_order_percentage, agreement_job_order_recruiter),
    (2, 'Account Manager', account_manager_percentage, account_manager_recruiter),
    (3, 'Working Candidate', working_candidate_percentage_, working_candidate_recruiter),
    (4, 'Candidate Ownership', ownership_share, candidate_ownership_recruiter),
    (5, 'Researcher', researcher_percentage, researcher_recruiter)
) AS roles (role_number, credit_role, share, recruiter_name)

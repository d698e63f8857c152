-- uses: quality_report
SELECT
    model,
    CASE
        WHEN starts_with(model, 'stage_') THEN 'staging'
        WHEN model IN ('invoice_detail', 'commission_summary') THEN 'intermediate'
        ELSE 'marts'
    END AS layer,
    CASE layer WHEN 'staging' THEN 'view' WHEN 'marts' THEN 'table' ELSE 'ephemeral' END
        AS materialization,
    coalesce(max(len(cells)), 0) AS row_count,
    count(*) AS checks_run,
    count(*) FILTER (NOT passed) AS checks_failed
FROM declared_checks JOIN quality_report USING (model, column_name, check_name)
GROUP BY model

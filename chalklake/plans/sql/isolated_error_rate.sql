-- The rejected share of selected sheets, per file and overall.
SELECT file_name,
    count(*) FILTER (outcome <> 'skipped') AS selected_sheets,
    count(*) FILTER (outcome NOT IN ('skipped', 'loaded')) AS rejected_sheets,
    rejected_sheets / nullif(selected_sheets, 0) * 100 AS error_pct
FROM ${sheet_triage}
GROUP BY ROLLUP (file_name)

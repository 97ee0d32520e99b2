-- How widely each column name occurs among the loaded sheets.
SELECT column_name, is_measure,
    count(DISTINCT (file_name, sheet)) AS sheet_count,
    count(DISTINCT file_name) AS file_count,
    count(DISTINCT CASE WHEN is_measure THEN metrik ELSE flat_name END) AS spelling_count,
    sheet_count / (SELECT count(*) FROM ${sheet_triage} WHERE outcome = 'loaded') * 100 AS sheet_pct,
    min(file_name) AS first_file
FROM ${loaded_columns}
GROUP BY column_name, is_measure

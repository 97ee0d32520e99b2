-- Each sheet's outcome and number of data rows.
WITH headers AS ${sheet_header_columns},
measured AS (SELECT DISTINCT file_name, sheet, true AS has_measures FROM headers WHERE is_measure),
clashing AS (
    SELECT DISTINCT file_name, sheet, true AS clashes
    FROM headers AS a
    JOIN headers AS b USING (file_name, sheet, column_name)
    WHERE a.col_idx < b.col_idx AND NOT (a.is_measure AND b.is_measure AND a.metrik = b.metrik))
SELECT file_name, sheet,
    CASE WHEN lower(sheet) IN ('metadata', 'referensi', 'cover', 'nasional') THEN 'skipped'
        WHEN count(read_error) > 0 THEN 'read_error'
        WHEN max(row_idx) < 8 THEN 'no_data'
        WHEN has_measures IS NULL THEN 'no_measures'
        WHEN clashes THEN 'name_clash'
        ELSE 'loaded' END AS outcome,
    count(*) FILTER (row_idx >= 8 AND read_error IS NULL) AS data_rows
FROM sheet_rows
LEFT JOIN measured USING (file_name, sheet)
LEFT JOIN clashing USING (file_name, sheet)
GROUP BY file_name, sheet, has_measures, clashes

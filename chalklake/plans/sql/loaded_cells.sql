-- Every cell of the loaded sheets' data rows, with the list of its row's identifier values.
WITH placed AS (
    SELECT * EXCLUDE (cells), nullif(cells[col_idx + 1], '') AS nilai
    FROM sheet_rows
    JOIN ${loaded_columns} USING (file_name, sheet)
    WHERE row_idx >= 8),
identified AS (
    SELECT file_name, sheet, row_idx,
        coalesce(list(nilai ORDER BY col_idx) FILTER (NOT is_measure), []) AS ids,
        coalesce(list(column_name ORDER BY col_idx) FILTER (NOT is_measure), []) AS id_names,
        count(*) FILTER (NOT is_measure AND nilai IS NULL) = 0 AS has_all_ids
    FROM placed
    GROUP BY file_name, sheet, row_idx)
SELECT * FROM placed JOIN identified USING (file_name, sheet, row_idx)

-- Where each loaded sheet's filled measure cells go.
WITH cells AS (
    SELECT *, count(nilai) OVER (PARTITION BY file_name, sheet, ids, col_idx ORDER BY row_idx) AS filled_so_far
    FROM ${loaded_cells}
    WHERE is_measure)
SELECT file_name, sheet,
    count(DISTINCT row_idx) AS data_rows,
    count(DISTINCT row_idx) FILTER (NOT has_all_ids) AS dropped_rows,
    count(nilai) AS filled_cells,
    count(nilai) FILTER (NOT has_all_ids) AS dropped_cells,
    count(nilai) FILTER (has_all_ids AND filled_so_far > 1) AS shadowed_cells,
    count(nilai) FILTER (has_all_ids AND filled_so_far = 1) AS kept_cells
FROM cells
GROUP BY file_name, sheet

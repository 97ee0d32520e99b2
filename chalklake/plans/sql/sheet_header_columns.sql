-- One row per column of each sheet that has a header row.
WITH sheets AS (
    SELECT file_name, sheet, max(len(cells)) AS width,
        any_value(cells) FILTER (row_idx = 6) AS tops,
        any_value(cells) FILTER (row_idx = 7) AS lowers
    FROM sheet_rows
    GROUP BY file_name, sheet
    HAVING bool_or(row_idx IN (6, 7))),
cells AS (
    SELECT file_name, sheet, col_idx, nullif(tops[col_idx + 1], '') AS top, nullif(lowers[col_idx + 1], '') AS low,
        count(nullif(tops[col_idx + 1], '')) OVER (PARTITION BY file_name, sheet ORDER BY col_idx) AS span
    FROM (SELECT *, CAST(unnest(range(width)) AS INT) AS col_idx FROM sheets)),
filled AS (
    SELECT file_name, sheet, col_idx,
        regexp_replace(first_value(top) OVER under_top, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS top,
        regexp_replace(coalesce(last_value(low IGNORE NULLS) OVER under_top, 'Unnamed'),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS low
    FROM cells
    WINDOW under_top AS (PARTITION BY file_name, sheet, span ORDER BY col_idx)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, sheet, top, low ORDER BY col_idx) - 1 AS earlier
    FROM filled),
flat AS (
    SELECT file_name, sheet, col_idx,
        CASE WHEN top IS NULL THEN replace(low, chr(10), '') ELSE top || '|' || low END
            || CASE WHEN earlier > 0 THEN '.' || earlier ELSE '' END AS flat_name,
        contains(flat_name, '|') AS is_measure,
        CASE WHEN is_measure THEN split_part(flat_name, '|', 1) END AS indikator,
        CASE WHEN is_measure THEN substr(flat_name, strpos(flat_name, '|') + 1) END AS metrik,
        trim(replace(regexp_replace(lower(coalesce(metrik, flat_name)), '[ /-]', '_', 'g'), '2025', ''), '_') AS name
    FROM numbered)
SELECT * EXCLUDE (name),
    CASE name WHEN 'perubahan_nilai_capaian_dari_tahun_lalu' THEN 'perubahan_capaian' ELSE name END AS column_name
FROM flat

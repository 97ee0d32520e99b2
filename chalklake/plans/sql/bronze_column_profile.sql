-- Missing values, variety and length of each Bronze column.
WITH cells AS (SELECT * FROM bronze_capaian UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
tops AS (
    SELECT column_name, value AS top_value, count(*) AS uses
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY uses DESC, value) = 1)
SELECT column_name,
    count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count,
    CAST(max(length(value)) AS INT) AS max_length,
    top_value,
    coalesce(uses, 0) AS top_count
FROM cells
LEFT JOIN tops USING (column_name)
GROUP BY column_name, top_value, uses

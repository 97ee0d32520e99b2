-- The share of distinct Bronze rows that reach Silver.
SELECT *, distinct_rows - valid_rows AS invalid_rows, valid_rows / nullif(distinct_rows, 0) * 100 AS validity_pct
FROM (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_capaian)) AS distinct_rows,
        (SELECT count(*) FROM ${silver}) AS valid_rows)

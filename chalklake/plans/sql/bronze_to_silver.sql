-- Silver from Bronze as CSV holds it, where an empty text is null.
WITH stored AS (SELECT nullif(COLUMNS(*), '') FROM bronze_capaian)
SELECT * FROM (WITH bronze_capaian AS (SELECT * FROM stored) SELECT * FROM ${silver})

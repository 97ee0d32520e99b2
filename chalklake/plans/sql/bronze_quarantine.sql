-- The Bronze rows that Silver leaves out.
WITH counted AS (SELECT *, count(*) AS copies FROM bronze_capaian GROUP BY ALL)
SELECT 'repeat' AS reason, * EXCLUDE (copies), copies - 1 AS dropped_rows FROM counted WHERE copies > 1
UNION ALL
SELECT 'no_province', * EXCLUDE (copies), 1
FROM counted
WHERE provinsi IS NULL OR lower(trim(provinsi, ' ')) IN ('', 'tidak diketahui')

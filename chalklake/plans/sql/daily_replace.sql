-- Each province's rows in the last release and in the new one.
SELECT provinsi,
    coalesce(before.n, 0) AS rows_before,
    coalesce(after.n, 0) AS rows_after,
    CASE WHEN rows_after = 0 THEN 'removed' WHEN rows_before = 0 THEN 'added' ELSE 'replaced' END AS outcome
FROM (SELECT provinsi, count(*) AS n FROM silver_prior GROUP BY provinsi) AS before
FULL JOIN (SELECT provinsi, count(*) AS n FROM ${silver} GROUP BY provinsi) AS after USING (provinsi)

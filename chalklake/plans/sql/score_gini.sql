-- The Gini coefficient of scores, from each score's position in its sorted group.
WITH used AS (
    SELECT kode_indikator, unnest([provinsi, NULL]) AS provinsi, nilai
    FROM ${scored_silver}
    WHERE nilai IS NOT NULL AND kode_indikator IS NOT NULL),
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY kode_indikator, provinsi ORDER BY nilai) AS i,
        count(*) OVER (PARTITION BY kode_indikator, provinsi) AS n
    FROM used)
SELECT kode_indikator, provinsi, n AS score_count, avg(nilai) AS mean_score,
    CASE WHEN min(nilai) = max(nilai) THEN 0
        ELSE 2 * sum((2 * i - n - 1) * nilai) / (2 * n * n * mean_score) END AS gini
FROM placed
GROUP BY kode_indikator, provinsi, n

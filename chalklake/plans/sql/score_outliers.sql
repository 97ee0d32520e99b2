-- The scores beyond 1.5 interquartile ranges from their indicator's quartiles.
WITH used AS (SELECT * FROM ${scored_silver} WHERE nilai IS NOT NULL AND kode_indikator IS NOT NULL),
quartiles AS (
    SELECT kode_indikator, scores[(len(scores) + 3) // 4] AS low, scores[(3 * len(scores) + 3) // 4] AS high
    FROM (SELECT kode_indikator, list_sort(list(exact_score)) AS scores FROM used GROUP BY kode_indikator))
SELECT provinsi, kabupaten_kota, kode_sekolah, kode_indikator, nilai,
    CAST(CAST(low AS VARCHAR) AS DOUBLE) AS q1,
    CAST(CAST(high AS VARCHAR) AS DOUBLE) AS q3,
    CASE WHEN exact_score < low THEN 'low' ELSE 'high' END AS side
FROM used
JOIN quartiles USING (kode_indikator)
WHERE low - exact_score > 1.5 * (high - low) OR exact_score - high > 1.5 * (high - low)

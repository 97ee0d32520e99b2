-- Pearson's correlation for every two indicators that at least three schools share.
WITH cells AS (SELECT * FROM ${mean_scores} WHERE nilai IS NOT NULL)
SELECT a.kode_indikator AS kode_a, b.kode_indikator AS kode_b, count(*) AS school_count,
    CASE WHEN max(a.nilai) - min(a.nilai) > 1e-9 AND max(b.nilai) - min(b.nilai) > 1e-9
        THEN corr(a.nilai, b.nilai) END AS correlation
FROM cells AS a
JOIN cells AS b ON a.kode_sekolah = b.kode_sekolah AND a.kode_indikator < b.kode_indikator
GROUP BY kode_a, kode_b
HAVING school_count >= 3

-- Each fact's mean score, null if it has none.
SELECT kode_sekolah, kode_indikator, avg(nilai) AS nilai
FROM ${scored_silver}
WHERE kode_sekolah IS NOT NULL AND kode_indikator IS NOT NULL
GROUP BY kode_sekolah, kode_indikator

-- The facts with more than one known label.
SELECT kode_sekolah, kode_indikator,
    count(*) AS row_count,
    count(DISTINCT label_capaian) AS label_count,
    string_agg(DISTINCT label_capaian, '|' ORDER BY label_capaian) AS label_list,
    bool_or(label_capaian = 'baik') AND bool_or(label_capaian IN ('kurang', 'rendah')) AS good_and_red
FROM ${silver}
WHERE kode_sekolah IS NOT NULL AND kode_indikator IS NOT NULL AND label_capaian <> 'tidak diketahui'
GROUP BY kode_sekolah, kode_indikator
HAVING label_count > 1

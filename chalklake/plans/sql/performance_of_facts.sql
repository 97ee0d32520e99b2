-- The region performance mart of a table named facts.
SELECT provinsi, kabupaten_kota,
    count(*) AS total_indikator,
    count(*) FILTER (label_capaian = 'baik') AS indikator_baik,
    count(*) FILTER (label_capaian IN ('kurang', 'rendah')) AS indikator_buruk,
    indikator_baik / total_indikator * 100 AS persentase_baik
FROM facts
GROUP BY provinsi, kabupaten_kota

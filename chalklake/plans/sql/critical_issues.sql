-- Red Silver rows per district and indicator.
SELECT provinsi, kabupaten_kota, kode_indikator, indikator, count(*) AS jumlah_isu_kritis
FROM ${silver}
WHERE label_capaian IN ('kurang', 'rendah')
GROUP BY ALL

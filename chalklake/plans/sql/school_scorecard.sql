-- Each named school's good share and ranks.
SELECT provinsi, kabupaten_kota, nama_satuan_pendidikan,
    count(*) AS total_indikator,
    count(*) FILTER (label_capaian = 'baik') AS indikator_baik,
    count(*) FILTER (label_capaian IN ('kurang', 'rendah')) AS indikator_buruk,
    indikator_baik / total_indikator * 100 AS persentase_baik,
    rank() OVER (PARTITION BY provinsi, kabupaten_kota ORDER BY persentase_baik DESC) AS district_rank,
    rank() OVER (ORDER BY persentase_baik DESC) AS national_rank
FROM ${silver}
WHERE nama_satuan_pendidikan <> 'tidak diketahui'
GROUP BY provinsi, kabupaten_kota, nama_satuan_pendidikan

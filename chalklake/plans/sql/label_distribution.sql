-- Silver rows per province, school type and label.
SELECT provinsi, jenis_satuan_pendidikan, label_capaian, count(*) AS jumlah_indikator
FROM ${silver}
GROUP BY ALL

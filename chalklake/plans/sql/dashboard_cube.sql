-- Performance at every region level, per school type and over all types.
SELECT CASE grouping(provinsi, kabupaten_kota) WHEN 0 THEN 'district' WHEN 1 THEN 'province' ELSE 'nation' END
        AS region_level,
    grouping(jenis_satuan_pendidikan) = 1 AS all_types,
    provinsi, kabupaten_kota, jenis_satuan_pendidikan,
    count(*) AS total_indikator,
    count(*) FILTER (label_capaian = 'baik') AS indikator_baik,
    count(*) FILTER (label_capaian IN ('kurang', 'rendah')) AS indikator_buruk,
    indikator_baik / nullif(total_indikator, 0) * 100 AS persentase_baik
FROM ${silver}
GROUP BY ROLLUP (provinsi, kabupaten_kota), ROLLUP (jenis_satuan_pendidikan)
HAVING total_indikator > 0

-- The three marts of a table named facts, stacked.
SELECT mart, provinsi, kabupaten_kota, jenis_satuan_pendidikan, label_capaian, kode_indikator, indikator,
    jumlah_indikator, jumlah_isu_kritis, total_indikator, indikator_baik, indikator_buruk, persentase_baik
FROM (
    SELECT 'gold_distribusi_label' AS mart, provinsi, jenis_satuan_pendidikan, label_capaian,
        count(*) AS jumlah_indikator
    FROM facts
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'gold_ketimpangan_wilayah' AS mart, provinsi, kabupaten_kota, kode_indikator, indikator,
        count(*) AS jumlah_isu_kritis
    FROM facts
    WHERE label_capaian IN ('kurang', 'rendah')
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'gold_performa_wilayah' AS mart, * FROM ${performance_of_facts})

-- The first five Bronze rows from each loaded sheet's first five data rows.
WITH cells AS (SELECT * FROM ${loaded_cells} WHERE row_idx <= 12)
SELECT file_name, sheet,
    CAST(row_number() OVER (PARTITION BY file_name, sheet ORDER BY ids, indikator) AS INT) AS preview_no,
    kabupaten_kota, nama_satuan_pendidikan, jenis_satuan_pendidikan, indikator, kode_indikator,
    label_capaian, nilai_capaian, perubahan_capaian
FROM ${bronze_of_cells}
QUALIFY preview_no <= 5

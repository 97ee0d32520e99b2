-- Every data record, aligned by column name.
SELECT * EXCLUDE (header, all_values),
    all_values['jumlah_murid'] AS jumlah_murid,
    all_values['nomor_berkas'] AS nomor_berkas,
    all_values['tanggal_unduh'] AS tanggal_unduh,
    all_values['terverifikasi'] AS terverifikasi
FROM ${aligned_csv_records}

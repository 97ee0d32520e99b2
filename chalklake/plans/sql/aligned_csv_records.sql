-- Every data record under the standard columns. The map all_values holds all of its values by heading.
SELECT drop_id, CAST(record_no AS INT) AS record_no, header,
    all_values['provinsi'] AS provinsi,
    all_values['kabupaten_kota'] AS kabupaten_kota,
    all_values['kode_sekolah'] AS kode_sekolah,
    all_values['nama_satuan_pendidikan'] AS nama_satuan_pendidikan,
    all_values['jenis_satuan_pendidikan'] AS jenis_satuan_pendidikan,
    all_values['status_satuan_pendidikan'] AS status_satuan_pendidikan,
    all_values['indikator'] AS indikator,
    all_values['kode_indikator'] AS kode_indikator,
    all_values['label_capaian'] AS label_capaian,
    all_values['nilai_capaian'] AS nilai_capaian,
    all_values['perubahan_capaian'] AS perubahan_capaian,
    all_values['catatan'] AS catatan,
    all_values
FROM (
    SELECT *, map_from_entries([(heading, fields[list_position(header, heading)])
        FOR heading IN list_sort(list_distinct(header)) IF fields[list_position(header, heading)] <> '']) AS all_values
    FROM ${csv_records}
    WHERE record_no > 0)

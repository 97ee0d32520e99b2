-- Every measure cell of the loaded sheets.
SELECT file_name, sheet, row_idx, col_idx,
    ids[list_position(id_names, 'kabupaten_kota')] AS kabupaten_kota,
    ids[list_position(id_names, 'nama_satuan_pendidikan')] AS nama_satuan_pendidikan,
    ids[list_position(id_names, 'jenis_satuan_pendidikan')] AS jenis_satuan_pendidikan,
    indikator, metrik, nilai
FROM ${loaded_cells}
WHERE is_measure

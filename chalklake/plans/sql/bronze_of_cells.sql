-- Bronze from a table of loaded cells named cells. The list all_values holds further columns too.
WITH firsts AS (
    SELECT file_name, sheet, ids, id_names, indikator, column_name, arg_min(nilai, row_idx) AS nilai
    FROM cells
    WHERE is_measure AND has_all_ids AND nilai IS NOT NULL
    GROUP BY ALL),
gathered AS (
    SELECT file_name, sheet, ids, indikator,
        map(id_names || list(column_name ORDER BY column_name), ids || list(nilai ORDER BY column_name)) AS cell
    FROM firsts
    GROUP BY file_name, sheet, ids, id_names, indikator)
SELECT file_name, sheet, ids,
    coalesce(cell['provinsi'], sheet) AS provinsi,
    cell['kabupaten_kota'] AS kabupaten_kota,
    cell['kode_sekolah'] AS kode_sekolah,
    cell['nama_satuan_pendidikan'] AS nama_satuan_pendidikan,
    cell['jenis_satuan_pendidikan'] AS jenis_satuan_pendidikan,
    cell['status_satuan_pendidikan'] AS status_satuan_pendidikan,
    indikator,
    split_part(indikator, ' ', 1) AS kode_indikator,
    cell['label_capaian'] AS label_capaian,
    cell['nilai_capaian'] AS nilai_capaian,
    cell['perubahan_capaian'] AS perubahan_capaian,
    list_sort([entry FOR entry IN map_entries(cell) IF entry.key <> 'provinsi']) AS all_values
FROM gathered

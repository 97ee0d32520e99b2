-- Bronze without exact repeats, cleaned, and without the rows that name no province.
SELECT *
FROM (
    SELECT * REPLACE (
        coalesce(nullif(lower(trim(provinsi, ' ')), ''), 'tidak diketahui') AS provinsi,
        coalesce(nullif(lower(trim(kabupaten_kota, ' ')), ''), 'tidak diketahui') AS kabupaten_kota,
        coalesce(nullif(lower(trim(nama_satuan_pendidikan, ' ')), ''), 'tidak diketahui') AS nama_satuan_pendidikan,
        coalesce(nullif(lower(trim(label_capaian, ' ')), ''), 'tidak diketahui') AS label_capaian)
    FROM (SELECT DISTINCT * FROM bronze_capaian))
WHERE provinsi <> 'tidak diketahui'

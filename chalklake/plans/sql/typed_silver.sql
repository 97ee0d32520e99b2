-- Silver with numeric scores and changes.
SELECT provinsi, kabupaten_kota, kode_sekolah, kode_indikator, label_capaian, nilai,
    CASE WHEN regexp_full_match(change_text, '-?[0-9]+([.,][0-9]+)?')
        THEN try_cast(replace(change_text, ',', '.') AS DOUBLE) END AS perubahan,
    CASE WHEN perubahan > 0 THEN 'naik'
        WHEN perubahan < 0 THEN 'turun'
        WHEN perubahan = 0 THEN 'tetap'
        WHEN change_text IN ('naik', 'turun', 'tetap') THEN change_text END AS arah
FROM (SELECT *, lower(trim(perubahan_capaian, ' ')) AS change_text FROM ${scored_silver})

-- Region performance on each day of arrival, merging each day's revisions into Silver from scratch.
WITH days AS (SELECT DISTINCT CAST(received_at AS DATE) AS as_of FROM capaian_revisions WHERE received_at IS NOT NULL),
winners AS (
    SELECT *
    FROM days
    JOIN ${clean_revisions} ON CAST(received_at AS DATE) <= as_of
    WHERE kode_sekolah IS NOT NULL AND kode_indikator IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_of, kode_sekolah, kode_indikator ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1),
facts AS (
    SELECT as_of, provinsi, kabupaten_kota, label_capaian
    FROM (SELECT * FROM days, ${silver})
    ANTI JOIN winners USING (as_of, kode_sekolah, kode_indikator)
    UNION ALL
    SELECT as_of, provinsi, kabupaten_kota, label_capaian FROM winners WHERE NOT withdrawn)
SELECT as_of, provinsi, kabupaten_kota,
    count(*) AS total_indikator,
    count(*) FILTER (label_capaian = 'baik') AS indikator_baik,
    count(*) FILTER (label_capaian IN ('kurang', 'rendah')) AS indikator_buruk,
    indikator_baik / total_indikator * 100 AS persentase_baik
FROM facts
GROUP BY as_of, provinsi, kabupaten_kota

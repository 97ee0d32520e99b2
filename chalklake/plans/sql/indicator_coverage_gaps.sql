-- The required indicators that a school left out or left unlabelled.
WITH facts AS (SELECT * FROM ${silver} WHERE kode_sekolah IS NOT NULL),
required AS (
    SELECT DISTINCT kode_sekolah, duties.kode_indikator, duties.indikator
    FROM (SELECT DISTINCT kode_sekolah, jenis_satuan_pendidikan FROM facts)
    JOIN (SELECT *, unnest(jenis_berlaku) AS school_type FROM indicator_catalog) AS duties
        ON lower(trim(school_type, ' ')) = lower(trim(jenis_satuan_pendidikan, ' ')))
SELECT kode_sekolah, kode_indikator, required.indikator,
    CASE WHEN count(label_capaian) = 0 THEN 'absent' ELSE 'unlabelled' END AS gap
FROM required
LEFT JOIN facts USING (kode_sekolah, kode_indikator)
GROUP BY kode_sekolah, kode_indikator, required.indikator
HAVING count(*) FILTER (label_capaian <> 'tidak diketahui') = 0

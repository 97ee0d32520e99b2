-- The five schools with the smallest digests in each province and school type.
SELECT *,
    count(*) OVER (PARTITION BY provinsi, jenis_satuan_pendidikan) AS stratum_size,
    stratum_size / least(stratum_size, 5) AS weight
FROM (SELECT DISTINCT provinsi, jenis_satuan_pendidikan, kode_sekolah FROM ${silver} WHERE kode_sekolah IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY provinsi, jenis_satuan_pendidikan ORDER BY sha256('audit|' || kode_sekolah)) <= 5

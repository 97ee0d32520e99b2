-- The schools whose code in the last release is another school's in the new one, grouped into chains.
WITH RECURSIVE main_codes AS (
    SELECT is_new, provinsi, kabupaten_kota, nama_satuan_pendidikan, kode_sekolah, count(*) AS row_count
    FROM (SELECT *, false AS is_new FROM silver_prior UNION ALL BY NAME SELECT *, true AS is_new FROM ${silver})
    WHERE kode_sekolah IS NOT NULL AND 'tidak diketahui' NOT IN (provinsi, kabupaten_kota, nama_satuan_pendidikan)
    GROUP BY is_new, provinsi, kabupaten_kota, nama_satuan_pendidikan, kode_sekolah
    QUALIFY row_number() OVER (
        PARTITION BY is_new, provinsi, kabupaten_kota, nama_satuan_pendidikan
        ORDER BY row_count DESC, kode_sekolah) = 1),
schools AS (
    SELECT kode_sekolah, provinsi, kabupaten_kota, nama_satuan_pendidikan FROM main_codes WHERE is_new
    QUALIFY row_number() OVER (
        PARTITION BY kode_sekolah ORDER BY row_count DESC, provinsi, kabupaten_kota, nama_satuan_pendidikan) = 1),
slipped AS (
    SELECT schools.*, old.kode_sekolah AS old_code
    FROM schools
    JOIN main_codes AS old USING (provinsi, kabupaten_kota, nama_satuan_pendidikan)
    WHERE NOT is_new AND old_code <> schools.kode_sekolah AND old_code IN (SELECT kode_sekolah FROM schools)),
links AS (
    SELECT kode_sekolah AS here, old_code AS there FROM slipped
    UNION
    SELECT old_code, kode_sekolah FROM slipped),
reach(kode_sekolah, reached) AS (
    SELECT kode_sekolah, kode_sekolah FROM slipped
    UNION
    SELECT kode_sekolah, there FROM reach JOIN links ON here = reached)
SELECT slipped.*, min(reached) AS chain_code, count(*) AS chain_size
FROM slipped
JOIN reach USING (kode_sekolah)
GROUP BY ALL

-- School codes grouped by chains of shared identities.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT kode_sekolah,
        [coalesce(lower(trim(part, ' ')), '') FOR part IN [provinsi, kabupaten_kota, nama_satuan_pendidikan]] AS parts
    FROM (
        SELECT * FROM bronze_capaian
        UNION ALL BY NAME SELECT * FROM silver_prior
        UNION ALL BY NAME SELECT * FROM capaian_revisions)
    WHERE kode_sekolah IS NOT NULL),
links AS (
    SELECT DISTINCT a.kode_sekolah AS here, b.kode_sekolah AS there
    FROM sightings AS a
    JOIN sightings AS b USING (parts)
    WHERE NOT list_has_any(parts, ['', 'tidak diketahui'])),
reach(kode_sekolah, reached) AS (
    SELECT kode_sekolah, kode_sekolah FROM sightings
    UNION
    SELECT kode_sekolah, there FROM reach JOIN links ON here = reached)
SELECT kode_sekolah, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY kode_sekolah

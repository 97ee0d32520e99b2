-- Moran's I of the official districts' red shares per indicator, by its textbook formula over directed borders.
WITH shares AS (
    SELECT kode_indikator, district_id, count(*) FILTER (label_capaian IN ('kurang', 'rendah')) / count(*) AS share
    FROM ${silver}
    JOIN ${official_regions} USING (provinsi, kabupaten_kota)
    WHERE kode_indikator IS NOT NULL
    GROUP BY kode_indikator, district_id),
centred AS (SELECT *, share - avg(share) OVER (PARTITION BY kode_indikator) AS z FROM shares),
borders AS (
    SELECT district_id AS here, neighbor_id AS there FROM district_borders
    UNION
    SELECT neighbor_id, district_id FROM district_borders),
products AS (
    SELECT a.kode_indikator, count(*) AS weight, sum(a.z * b.z) AS product
    FROM borders
    JOIN centred AS a ON a.district_id = here
    JOIN centred AS b ON b.district_id = there AND b.kode_indikator = a.kode_indikator
    WHERE here <> there
    GROUP BY a.kode_indikator)
SELECT kode_indikator, count(*) AS district_count, coalesce(weight // 2, 0) AS border_count,
    CASE WHEN count(DISTINCT share) > 1 THEN count(*) / weight * product / sum(z * z) END AS morans_i
FROM centred
LEFT JOIN products USING (kode_indikator)
GROUP BY kode_indikator, weight, product

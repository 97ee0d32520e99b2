-- The ten best and the ten worst districts.
WITH regions AS ${region_performance},
placed AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY persentase_baik DESC, provinsi, kabupaten_kota) AS n, *
    FROM regions
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY persentase_baik, provinsi, kabupaten_kota), *
    FROM regions)
SELECT side, CAST(n AS INT) AS place, provinsi, kabupaten_kota, total_indikator, persentase_baik
FROM placed
WHERE n <= 10

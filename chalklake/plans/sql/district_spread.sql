-- The best, worst and median official district of each province.
SELECT provinsi,
    count(*) AS district_count,
    first(kabupaten_kota ORDER BY persentase_baik DESC, kabupaten_kota) AS best_district,
    max(persentase_baik) AS best_pct,
    first(kabupaten_kota ORDER BY persentase_baik, kabupaten_kota) AS worst_district,
    min(persentase_baik) AS worst_pct,
    best_pct - worst_pct AS gap_points,
    median(persentase_baik) AS median_pct
FROM (SELECT DISTINCT * EXCLUDE (district_id) FROM ${official_regions})
GROUP BY provinsi

-- Each reported district with the nearest official name of its province, within three edits.
WITH places AS (
    SELECT *, provinsi AS official_province FROM ${region_performance} WHERE kabupaten_kota <> 'tidak diketahui')
SELECT provinsi, kabupaten_kota, total_indikator AS row_count, district_id, official_name, edit_distance
FROM ${nearest_districts}

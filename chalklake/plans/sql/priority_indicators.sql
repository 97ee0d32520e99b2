-- Each district's three indicators with the most red rows.
WITH counts AS (
    SELECT provinsi, kabupaten_kota, kode_indikator, count(*) AS total,
        count(*) FILTER (label_capaian IN ('kurang', 'rendah')) AS red
    FROM ${silver}
    WHERE kode_indikator IS NOT NULL
    GROUP BY ALL)
SELECT provinsi, kabupaten_kota,
    CAST(row_number() OVER (PARTITION BY provinsi, kabupaten_kota ORDER BY red DESC, kode_indikator) AS INT)
        AS priority,
    kode_indikator,
    red AS jumlah_isu_kritis,
    red / total * 100 AS district_red_pct,
    sum(red) OVER nation / sum(total) OVER nation * 100 AS national_red_pct
FROM counts
WINDOW nation AS (PARTITION BY kode_indikator)
QUALIFY priority <= 3 AND red > 0

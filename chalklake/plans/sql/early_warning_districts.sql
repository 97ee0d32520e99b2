-- The districts with a higher share of red and falling rows than the nation.
WITH counts AS (
    SELECT provinsi, kabupaten_kota, count(*) AS total_indikator,
        count(*) FILTER (label_capaian IN ('kurang', 'rendah') AND arah = 'turun') AS warning_rows
    FROM ${typed_silver}
    GROUP BY provinsi, kabupaten_kota)
SELECT *,
    warning_rows / total_indikator * 100 AS warning_pct,
    sum(warning_rows) OVER () / sum(total_indikator) OVER () * 100 AS national_pct
FROM counts
QUALIFY warning_pct > national_pct

-- Provinces ranked by red share.
SELECT provinsi,
    count(*) AS total_indikator,
    count(*) FILTER (label_capaian IN ('kurang', 'rendah')) AS indikator_buruk,
    indikator_buruk / total_indikator * 100 AS persentase_buruk,
    CAST(rank() OVER (ORDER BY persentase_buruk DESC) AS INT) AS red_rank
FROM ${silver}
GROUP BY provinsi

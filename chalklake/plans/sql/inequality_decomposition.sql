-- Each indicator's score variance, split by level.
WITH means AS (
    SELECT kode_indikator, nilai,
        avg(nilai) OVER (PARTITION BY kode_indikator) AS nation,
        avg(nilai) OVER (PARTITION BY kode_indikator, provinsi) AS province,
        avg(nilai) OVER (PARTITION BY kode_indikator, provinsi, kabupaten_kota) AS district
    FROM ${scored_silver}
    WHERE nilai IS NOT NULL AND kode_indikator IS NOT NULL)
SELECT kode_indikator,
    count(*) AS score_count,
    avg((nilai - nation) ** 2) AS total_variance,
    avg((province - nation) ** 2) AS between_provinces,
    avg((district - province) ** 2) AS between_districts,
    avg((nilai - district) ** 2) AS within_districts
FROM means
GROUP BY kode_indikator

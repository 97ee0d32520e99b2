-- The sets of indicators that are red together in 5% of the schools, grown one indicator at a time.
WITH RECURSIVE facts AS (SELECT * FROM ${silver} WHERE kode_sekolah IS NOT NULL),
reds AS (
    SELECT kode_indikator AS code, list(DISTINCT kode_sekolah) AS red_schools,
        (SELECT count(DISTINCT kode_sekolah) FROM facts) AS all_schools
    FROM facts
    WHERE label_capaian IN ('kurang', 'rendah') AND kode_indikator IS NOT NULL
    GROUP BY kode_indikator),
grown(codes, schools, population) AS (
    SELECT [code], red_schools, all_schools FROM reds
    UNION ALL
    SELECT list_append(codes, code), list_intersect(schools, red_schools), population
    FROM grown
    JOIN reds ON code > codes[-1]
    WHERE 20 * len(list_intersect(schools, red_schools)) >= population)
SELECT array_to_string(codes, '|') AS kode_list, CAST(len(codes) AS INT) AS set_size,
    len(schools) AS school_count, len(schools) / population * 100 AS support_pct
FROM grown
WHERE len(codes) > 1

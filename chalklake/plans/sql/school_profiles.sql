-- Each school's mean score in the five dimensions, for the schools that have all five.
SELECT kode_sekolah,
    avg(nilai) FILTER (kode_indikator LIKE 'A%') AS a,
    avg(nilai) FILTER (kode_indikator LIKE 'B%') AS b,
    avg(nilai) FILTER (kode_indikator LIKE 'C%') AS c,
    avg(nilai) FILTER (kode_indikator LIKE 'D%') AS d,
    avg(nilai) FILTER (kode_indikator LIKE 'E%') AS e
FROM ${scored_silver}
WHERE kode_sekolah IS NOT NULL
GROUP BY kode_sekolah
HAVING a + b + c + d + e IS NOT NULL

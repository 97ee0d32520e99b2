-- Per school, the rows whose stated change disagrees with the scores of the two releases.
WITH old AS (
    SELECT kode_sekolah, kode_indikator, min(nilai) AS old_score
    FROM (
        SELECT *, try_cast(replace(nilai_capaian, ',', '.') AS DOUBLE) AS nilai
        FROM silver_prior
        WHERE regexp_full_match(nilai_capaian, ' *[0-9]+([.,][0-9]+)? *'))
    WHERE nilai <= 100
    GROUP BY kode_sekolah, kode_indikator
    HAVING count(DISTINCT nilai) = 1),
judged AS (
    SELECT kode_sekolah, lower(trim(perubahan_capaian, ' ')) AS stated, nilai - old_score AS moved,
        CASE WHEN regexp_full_match(stated, '-?[0-9]+([.,][0-9]+)?')
            THEN abs(try_cast(replace(stated, ',', '.') AS DOUBLE) - moved) > 0.25
            WHEN stated = 'naik' THEN moved < -0.25
            WHEN stated = 'tetap' THEN abs(moved) - 0.5 > 0.25
            WHEN stated = 'turun' THEN moved > 0.25 END AS is_wrong
    FROM ${scored_silver}
    JOIN old USING (kode_sekolah, kode_indikator))
SELECT kode_sekolah, count(is_wrong) AS checked_rows, count(*) FILTER (is_wrong) AS wrong_rows,
    wrong_rows / checked_rows * 100 AS wrong_pct
FROM judged
GROUP BY kode_sekolah
HAVING wrong_rows > 0

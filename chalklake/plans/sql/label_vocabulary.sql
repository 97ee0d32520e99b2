-- The labels in Silver, with their raw spellings and how the marts count them.
WITH spelled AS (SELECT *, label_capaian AS spelling FROM bronze_capaian)
SELECT label_capaian,
    count(*) AS row_count,
    count(DISTINCT spelling) AS spelling_count,
    CASE WHEN label_capaian = 'baik' THEN 'good' WHEN label_capaian IN ('kurang', 'rendah') THEN 'bad'
        ELSE 'neither' END AS counted_as,
    counted_as = 'neither'
        AND regexp_full_match(label_capaian, '[\s\v\x85\pZ]*(baik|kurang|rendah)[\s\v\x85\pZ]*') AS missed
FROM (WITH bronze_capaian AS (SELECT * FROM spelled) SELECT * FROM ${silver})
GROUP BY label_capaian

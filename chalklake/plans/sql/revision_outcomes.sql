-- Per province, what the winning revisions do to the standing of their facts.
WITH standings(label_capaian, standing) AS (VALUES ('kurang', 0), ('rendah', 0), ('baik', 2)),
published AS (
    SELECT kode_sekolah, kode_indikator, min(coalesce(standing, 1)) AS earlier
    FROM ${silver}
    LEFT JOIN standings USING (label_capaian)
    GROUP BY kode_sekolah, kode_indikator),
outcomes AS (
    SELECT provinsi,
        CASE WHEN withdrawn THEN 'withdrawn'
            WHEN earlier IS NULL THEN 'added'
            WHEN coalesce(standing, 1) > earlier THEN 'raised'
            WHEN coalesce(standing, 1) < earlier THEN 'lowered' END AS outcome
    FROM ${winning_revisions}
    LEFT JOIN standings USING (label_capaian)
    LEFT JOIN published USING (kode_sekolah, kode_indikator))
SELECT provinsi, count(*) AS revised_facts,
    count(*) FILTER (outcome = 'withdrawn') AS withdrawn_facts,
    count(*) FILTER (outcome = 'added') AS added_facts,
    count(*) FILTER (outcome = 'raised') AS raised_facts,
    count(*) FILTER (outcome = 'lowered') AS lowered_facts,
    (raised_facts - lowered_facts) / revised_facts * 100 AS net_raised_pct
FROM outcomes
GROUP BY provinsi

-- The periods during which each revised fact held a label.
WITH states AS (
    SELECT kode_sekolah, kode_indikator, revised_at,
        CASE WHEN withdrawn IS NOT TRUE
            THEN coalesce(nullif(lower(trim(label_capaian, ' ')), ''), 'tidak diketahui') END AS label
    FROM capaian_revisions
    WHERE kode_sekolah IS NOT NULL AND kode_indikator IS NOT NULL AND revised_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kode_sekolah, kode_indikator, revised_at ORDER BY revision_id DESC) = 1),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY kode_sekolah, kode_indikator ORDER BY revised_at)
            - row_number() OVER (PARTITION BY kode_sekolah, kode_indikator, label ORDER BY revised_at) AS island
    FROM states)
SELECT kode_sekolah, kode_indikator,
    min(revised_at) AS valid_from,
    lead(min(revised_at)) OVER (PARTITION BY kode_sekolah, kode_indikator ORDER BY min(revised_at)) AS valid_to,
    label AS label_capaian,
    count(*) AS revision_count
FROM islands
GROUP BY kode_sekolah, kode_indikator, label, island
QUALIFY label IS NOT NULL

-- Revisions per province and day.
SELECT provinsi, CAST(revised_at AS DATE) AS revised_on,
    count(*) AS revision_count,
    count(*) FILTER (withdrawn) AS withdrawn_count,
    count(*) FILTER (NOT withdrawn AND label_capaian IN ('kurang', 'rendah')) AS red_count,
    count(*) FILTER (received_at > revised_at + INTERVAL 24 HOURS) AS late_count
FROM ${clean_revisions}
WHERE revised_at IS NOT NULL
GROUP BY provinsi, revised_on

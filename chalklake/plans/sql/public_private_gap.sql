-- The red share of public and private schools' rows.
SELECT provinsi, kode_indikator,
    count(*) FILTER (status = 'negeri') AS public_rows,
    count(*) FILTER (status = 'swasta') AS private_rows,
    count(*) FILTER (status = 'negeri' AND is_red) / nullif(public_rows, 0) * 100 AS public_red_pct,
    count(*) FILTER (status = 'swasta' AND is_red) / nullif(private_rows, 0) * 100 AS private_red_pct,
    public_red_pct - private_red_pct AS gap_points
FROM (
    SELECT *, lower(trim(status_satuan_pendidikan, ' ')) AS status, label_capaian IN ('kurang', 'rendah') AS is_red
    FROM ${silver})
WHERE kode_indikator IS NOT NULL AND status IN ('negeri', 'swasta')
GROUP BY provinsi, kode_indikator

-- The labels and the state of each fact in a table named facts.
SELECT kode_sekolah, kode_indikator,
    string_agg(DISTINCT label_capaian, '|' ORDER BY label_capaian) AS labels,
    CASE WHEN bool_or(label_capaian IN ('kurang', 'rendah')) THEN 'red'
        WHEN bool_or(label_capaian = 'baik') THEN 'good' ELSE 'other' END AS state
FROM facts
WHERE kode_sekolah IS NOT NULL AND kode_indikator IS NOT NULL
GROUP BY kode_sekolah, kode_indikator

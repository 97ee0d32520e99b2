-- Region performance per official district, after matching provinces and district names.
WITH places AS ${matched_places}
SELECT district_id, register.provinsi, register.kabupaten_kota,
    CAST(sum(CASE WHEN edit_distance > 0 OR (edit_distance = 0 AND rule <> 'official') THEN total_indikator ELSE 0 END)
        AS BIGINT) AS repaired_rows,
    CAST(sum(total_indikator) AS BIGINT) AS total_indikator,
    CAST(sum(indikator_baik) AS BIGINT) AS indikator_baik,
    CAST(sum(indikator_buruk) AS BIGINT) AS indikator_buruk,
    sum(indikator_baik) / sum(total_indikator) * 100 AS persentase_baik
FROM ${nearest_districts}
LEFT JOIN district_register AS register USING (district_id)
GROUP BY district_id, register.provinsi, register.kabupaten_kota

-- Each file's records, missing columns and earlier identical file.
WITH counted AS (
    SELECT drop_id, header, count(*) - 1 AS records, count(*) FILTER (len(fields) <> len(header)) AS ragged
    FROM ${csv_records}
    GROUP BY drop_id, header)
SELECT drop_id,
    coalesce(records, 0) AS record_count,
    coalesce(ragged, 0) AS ragged_records,
    coalesce(array_to_string([name
        FOR name IN ['provinsi', 'kabupaten_kota', 'jenis_satuan_pendidikan', 'indikator', 'kode_indikator',
            'label_capaian']
        IF NOT list_contains(coalesce(header, []), name)], ','), '') AS missing_columns,
    list_contains(coalesce(header, []), 'provinsi') AS accepted,
    (SELECT min(earlier.drop_id) FROM csv_drops AS earlier
        WHERE earlier.csv_text = drops.csv_text AND earlier.drop_id < drops.drop_id) AS copy_of
FROM csv_drops AS drops
LEFT JOIN counted USING (drop_id)

-- Silver from the files that have the province column.
WITH bronze_capaian AS (
    SELECT * EXCLUDE (drop_id, record_no, header) FROM ${aligned_csv_records} WHERE list_contains(header, 'provinsi'))
SELECT * EXCLUDE (all_values) FROM ${silver}

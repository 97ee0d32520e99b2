-- Region performance with and without the rows that cleaning made equal.
WITH facts AS (SELECT DISTINCT * FROM ${silver})
SELECT provinsi, kabupaten_kota,
    whole.total_indikator AS silver_rows,
    thinned.total_indikator AS distinct_rows,
    silver_rows - distinct_rows AS surplus_rows,
    whole.persentase_baik,
    thinned.persentase_baik AS persentase_baik_distinct
FROM ${region_performance} AS whole
JOIN ${performance_of_facts} AS thinned USING (provinsi, kabupaten_kota)

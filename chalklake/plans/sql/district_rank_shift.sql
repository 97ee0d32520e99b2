-- Each district's good share and rank in both releases.
WITH before AS (SELECT *, rank() OVER (ORDER BY persentase_baik DESC) AS place FROM ${stream_region_performance}),
after AS (SELECT *, rank() OVER (ORDER BY persentase_baik DESC) AS place FROM ${region_performance})
SELECT provinsi, kabupaten_kota,
    before.persentase_baik AS old_pct,
    after.persentase_baik AS new_pct,
    CAST(before.place AS INT) AS old_rank,
    CAST(after.place AS INT) AS new_rank,
    old_rank - new_rank AS places_gained
FROM before
FULL JOIN after USING (provinsi, kabupaten_kota)

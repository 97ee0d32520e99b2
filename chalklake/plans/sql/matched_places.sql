-- Label counts of the distinct Bronze rows per reported place, unknown provinces included, with its official province.
WITH facts AS (
    SELECT coalesce(nullif(lower(trim(provinsi, ' ')), ''), 'tidak diketahui') AS provinsi,
        coalesce(nullif(lower(trim(kabupaten_kota, ' ')), ''), 'tidak diketahui') AS kabupaten_kota,
        regexp_replace(lower(label_capaian), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS label_capaian
    FROM (SELECT DISTINCT * FROM bronze_capaian)),
register AS (
    SELECT lower(trim(provinsi, ' ')) AS provinsi, lower(trim(kabupaten_kota, ' ')) AS kabupaten_kota
    FROM district_register),
untitled AS (
    SELECT provinsi, regexp_replace(provinsi, '^[\pZ\t-\r\x85]*(prov(insi)?[. ]+)?|[\pZ\t-\r\x85]+$', '', 'g') AS name
    FROM (SELECT provinsi FROM facts UNION SELECT provinsi FROM register)),
names AS (
    SELECT name, min(provinsi) AS by_name FROM register JOIN untitled USING (provinsi)
    GROUP BY name HAVING count(DISTINCT provinsi) = 1),
homes AS (
    SELECT kabupaten_kota, min(provinsi) AS by_district FROM register
    GROUP BY kabupaten_kota HAVING count(DISTINCT provinsi) = 1)
SELECT places.*, coalesce(by_name, by_district) AS official_province,
    CASE WHEN by_name = provinsi THEN 'official'
        WHEN by_name IS NOT NULL THEN 'by_name'
        WHEN by_district IS NOT NULL THEN 'by_district' END AS rule
FROM ${performance_of_facts} AS places
JOIN untitled USING (provinsi)
LEFT JOIN names USING (name)
LEFT JOIN homes USING (kabupaten_kota)

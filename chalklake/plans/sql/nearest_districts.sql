-- Each row of a table named places with the nearest district of its official province, within three edits.
-- DuckDB counts edits in bytes, so each character is first replaced by its position among both names' own.
WITH pairs AS (
    SELECT places.provinsi, places.kabupaten_kota, district_id, register.kabupaten_kota AS official_name,
        string_split(places.kabupaten_kota, '') AS ours,
        regexp_extract_all(lower(trim(register.kabupaten_kota, ' ')), '(?s).') AS theirs,
        list_distinct(ours || theirs) AS alphabet
    FROM places
    JOIN district_register AS register ON official_province = lower(trim(register.provinsi, ' '))
    WHERE places.kabupaten_kota <> 'tidak diketahui'),
distances AS (
    SELECT *, CAST(levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN ours], ''),
        coalesce(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN theirs], ''), '')
    ) AS INT) AS edit_distance
    FROM pairs)
SELECT places.*, district_id, official_name, edit_distance
FROM places
LEFT JOIN (SELECT * FROM distances WHERE edit_distance <= 3) USING (provinsi, kabupaten_kota)
QUALIFY row_number() OVER (PARTITION BY provinsi, kabupaten_kota ORDER BY edit_distance, district_id) = 1

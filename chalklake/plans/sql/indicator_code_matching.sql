-- Each reported code and heading with the catalog entry of the code that either starts with.
WITH reported AS (
    SELECT kode_indikator, indikator, count(*) AS row_count,
        [nullif(regexp_extract(upper(text), '^([A-Z](\.[0-9]+)+)(\.?$|[^0-9A-Z.]|\.[^0-9])', 1), '')
            FOR text IN [kode_indikator, indikator]] AS codes
    FROM ${silver}
    GROUP BY kode_indikator, indikator)
SELECT reported.kode_indikator, reported.indikator, row_count,
    official.kode_indikator AS official_code, official.indikator AS official_heading,
    CASE WHEN official_code IS NULL THEN 'not_in_catalog'
        WHEN official_code IS DISTINCT FROM reported.kode_indikator THEN 'malformed_code'
        WHEN official_heading IS DISTINCT FROM reported.indikator THEN 'reworded'
        ELSE 'official' END AS status
FROM reported
LEFT JOIN indicator_catalog AS official
    ON official.kode_indikator = coalesce(codes[1], codes[2], reported.kode_indikator)

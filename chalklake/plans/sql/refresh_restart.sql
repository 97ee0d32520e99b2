-- The marts of an unbroken run from the decoded sheets. An empty heading is null once it has been through CSV.
WITH bronze_capaian AS (
    SELECT * EXCLUDE (file_name, sheet, ids)
        REPLACE (nullif(indikator, '') AS indikator, nullif(kode_indikator, '') AS kode_indikator)
    FROM ${reshaped_sheets}),
facts AS ${silver}
SELECT * FROM ${marts_of_facts}

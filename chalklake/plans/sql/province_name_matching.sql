-- Each reported place with its official province and the rule that found it.
SELECT provinsi, kabupaten_kota, total_indikator AS row_count, official_province, rule FROM ${matched_places}

-- Region performance of the districts in the register, once per register entry.
SELECT district_id, regions.*
FROM ${region_performance} AS regions
JOIN district_register AS register
    ON regions.provinsi = lower(trim(register.provinsi, ' '))
    AND regions.kabupaten_kota = lower(trim(register.kabupaten_kota, ' '))

-- Performance by district and school type in the province with the most red rows.
SELECT * EXCLUDE (region_level, all_types)
FROM ${dashboard_cube}
WHERE region_level = 'district' AND NOT all_types
    AND provinsi = (SELECT provinsi FROM ${red_concentration} ORDER BY indikator_buruk DESC, provinsi LIMIT 1)

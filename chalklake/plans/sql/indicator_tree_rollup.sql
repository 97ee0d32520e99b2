-- Performance per province at each node of the indicator code tree.
SELECT provinsi,
    array_to_string(parts[1:node_depth + 1], '.') AS node,
    node_depth,
    count(*) AS total_indikator,
    count(*) FILTER (label_capaian = 'baik') AS indikator_baik,
    count(*) FILTER (label_capaian IN ('kurang', 'rendah')) AS indikator_buruk,
    indikator_baik / total_indikator * 100 AS persentase_baik
FROM (
    SELECT *, string_split(kode_indikator, '.') AS parts, CAST(unnest(range(len(parts))) AS INT) AS node_depth
    FROM ${silver}
    WHERE regexp_full_match(kode_indikator, '[A-Z](\.[0-9]+)*'))
GROUP BY provinsi, node, node_depth

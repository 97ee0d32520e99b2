-- The rows in each layer.
WITH marts AS ${gold_database_publish}
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_capaian
UNION ALL
SELECT 'silver', count(*) FROM ${silver}
UNION ALL
SELECT layer, count(mart)
FROM (VALUES ('gold_distribusi_label'), ('gold_ketimpangan_wilayah'), ('gold_performa_wilayah')) AS layers(layer)
LEFT JOIN marts ON mart = layer
GROUP BY layer

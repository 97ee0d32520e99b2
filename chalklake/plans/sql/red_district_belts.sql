-- The lagging official districts, grouped by chains of shared borders.
WITH RECURSIVE lagging AS (
    SELECT district_id, indikator_buruk / total_indikator * 100 AS red_pct
    FROM ${official_regions}
    WHERE indikator_buruk / total_indikator
        > (SELECT sum(indikator_buruk) / sum(total_indikator) FROM ${region_performance})),
borders AS (
    SELECT district_id AS here, neighbor_id AS there FROM district_borders
    UNION
    SELECT neighbor_id, district_id FROM district_borders),
reach(district_id, reached) AS (
    SELECT district_id, district_id FROM lagging
    UNION
    SELECT district_id, there FROM reach JOIN borders ON here = reached
    WHERE there IN (SELECT district_id FROM lagging))
SELECT district_id, red_pct, min(reached) AS belt_id, count(*) AS belt_size
FROM lagging
JOIN reach USING (district_id)
GROUP BY district_id, red_pct

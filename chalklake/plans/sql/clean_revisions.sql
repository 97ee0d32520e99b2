-- Each revision once, cleaned as Silver is.
WITH bronze_capaian AS (SELECT * FROM capaian_revisions)
SELECT * REPLACE (coalesce(withdrawn, false) AS withdrawn) FROM ${silver}

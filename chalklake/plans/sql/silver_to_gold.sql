-- The marts of the last release.
WITH facts AS (SELECT * FROM silver_prior)
SELECT * FROM ${marts_of_facts}

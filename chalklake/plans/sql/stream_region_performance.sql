-- Region performance once all of the last release has arrived.
WITH facts AS (SELECT * FROM silver_prior)
SELECT * FROM ${performance_of_facts}

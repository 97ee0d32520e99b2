-- Region performance of the new release.
WITH facts AS ${silver}
SELECT * FROM ${performance_of_facts}

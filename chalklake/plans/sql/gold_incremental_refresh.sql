-- Region performance after all corrections.
WITH facts AS ${silver_upsert_revisions}
SELECT * FROM ${performance_of_facts}

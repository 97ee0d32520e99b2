-- Each fact's labels and state in the last release and the new one; null where it is absent.
SELECT kode_sekolah, kode_indikator,
    before.labels AS old_labels, after.labels AS new_labels, before.state AS old_state, after.state AS new_state
FROM (WITH facts AS (SELECT * FROM silver_prior) SELECT * FROM ${labels_of_facts}) AS before
FULL JOIN (WITH facts AS ${silver} SELECT * FROM ${labels_of_facts}) AS after USING (kode_sekolah, kode_indikator)

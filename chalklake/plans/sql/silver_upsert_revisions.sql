-- Silver with each revised fact replaced by its winning revision, or removed if that is a withdrawal.
WITH winners AS ${winning_revisions}
SELECT * FROM ${silver} ANTI JOIN winners USING (kode_sekolah, kode_indikator)
UNION ALL BY NAME
SELECT * EXCLUDE (revision_id, revised_at, received_at, withdrawn) FROM winners WHERE NOT withdrawn

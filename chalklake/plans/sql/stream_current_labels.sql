-- The winning revision of each fact that is not withdrawn.
SELECT kode_sekolah, kode_indikator, revision_id, revised_at, provinsi, label_capaian, nilai_capaian
FROM ${winning_revisions}
WHERE NOT withdrawn

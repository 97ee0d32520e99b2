-- The facts whose labels differ between the releases.
SELECT kode_sekolah, kode_indikator,
    CASE WHEN old_labels IS NULL THEN 'added' WHEN new_labels IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
    old_labels, new_labels
FROM ${facts_in_either_release}
WHERE old_labels IS DISTINCT FROM new_labels

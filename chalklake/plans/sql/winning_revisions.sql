-- The latest revision of each fact.
SELECT *
FROM ${clean_revisions}
WHERE kode_sekolah IS NOT NULL AND kode_indikator IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY kode_sekolah, kode_indikator ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1

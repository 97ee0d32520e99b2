-- The revisions that give a red label to a fact that Silver shows as good.
SELECT revision_id, revised_at, provinsi, kabupaten_kota, kode_sekolah, kode_indikator, label_capaian
FROM ${clean_revisions}
SEMI JOIN (SELECT * FROM ${silver} WHERE label_capaian = 'baik') USING (kode_sekolah, kode_indikator)
WHERE NOT withdrawn AND label_capaian IN ('kurang', 'rendah')

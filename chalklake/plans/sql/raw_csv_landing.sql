-- The latest file of each name.
SELECT file_name, drop_id, strlen(csv_text) AS byte_count, sha256(csv_text) AS content_sha256
FROM csv_drops
WHERE csv_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, drop_id DESC) = 1

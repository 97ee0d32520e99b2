-- The fields of every record of every delivered file, beside its file's header, which is record 0.
WITH files AS (
    SELECT drop_id,
        regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM csv_drops),
parsed AS (
    SELECT drop_id, record_no,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM (SELECT drop_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no FROM files))
SELECT *, first_value(fields) OVER (PARTITION BY drop_id ORDER BY record_no) AS header FROM parsed

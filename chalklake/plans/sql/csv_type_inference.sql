-- The narrowest type that fits each column of each file.
SELECT drop_id, col_idx, column_name, count(value) AS filled_count,
    CASE WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(try_cast(value AS INT)) = count(value)
            THEN 'int'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(try_cast(value AS BIGINT)) = count(value)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(trim(value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d')) AND count(try_cast(value AS DATE)) = count(value)
            THEN 'date'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type
FROM (
    SELECT drop_id, col_idx, header[col_idx + 1] AS column_name,
        CASE WHEN record_no > 0 THEN nullif(fields[col_idx + 1], '') END AS value
    FROM (SELECT *, CAST(unnest(range(len(header))) AS INT) AS col_idx FROM ${csv_records}))
GROUP BY drop_id, col_idx, column_name

-- Silver with each row's score, as a double and as an exact decimal; null where it has none.
SELECT * EXCLUDE (digits),
    CASE WHEN try_cast(digits AS DECIMAL(30, 24)) <= 100 THEN try_cast(digits AS DOUBLE) END AS nilai,
    CASE WHEN try_cast(digits AS DECIMAL(30, 24)) <= 100 THEN try_cast(digits AS DECIMAL(30, 24)) END AS exact_score
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(trim(nilai_capaian, ' '), '[0-9]+([.,][0-9]+)?')
            THEN replace(trim(nilai_capaian, ' '), ',', '.') END AS digits
    FROM ${silver})

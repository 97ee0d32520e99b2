-- The columns of the sheets that load.
SELECT *
FROM ${sheet_header_columns}
SEMI JOIN (SELECT * FROM ${sheet_triage} WHERE outcome = 'loaded') USING (file_name, sheet)

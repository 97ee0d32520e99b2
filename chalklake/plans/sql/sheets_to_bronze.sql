-- The standard columns of Bronze from the decoded sheets.
SELECT * EXCLUDE (file_name, sheet, ids, all_values) FROM ${reshaped_sheets}

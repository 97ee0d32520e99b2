-- Bronze from all data rows of the loaded sheets.
WITH cells AS ${loaded_cells}
SELECT * FROM ${bronze_of_cells}

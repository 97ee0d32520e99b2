"""Reports on data quality, regions, inequality and change. Each takes DataFrames and returns a DataFrame."""

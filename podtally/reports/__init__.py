"""Reports built on download counts. Each takes DataFrames and returns a DataFrame."""

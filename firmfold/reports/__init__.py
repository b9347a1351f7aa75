"""Reports on inputs, settings and results. Each takes DataFrames and returns a DataFrame."""

"""Reports over cleaned sales. Each takes DataFrames and returns a DataFrame."""

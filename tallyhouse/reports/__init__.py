"""Read-only reports that each take DataFrames and return a DataFrame."""

"""Read-only audit and summary reports. Each takes DataFrames and returns a DataFrame."""

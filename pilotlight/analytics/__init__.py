"""Reports implemented as plain functions that take DataFrames and return a DataFrame."""

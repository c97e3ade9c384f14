"""Report operators: pure functions from input DataFrames and Params to a DataFrame."""

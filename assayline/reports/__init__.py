"""Read-only analyses of the layers. Each takes DataFrames and returns a DataFrame."""

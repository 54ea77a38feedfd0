"""Reports over loaded tables. Each takes DataFrames and returns one; time columns may be strings or timestamps."""

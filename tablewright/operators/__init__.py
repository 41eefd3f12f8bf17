"""Pure DataFrame transforms: each takes and returns DataFrames and stores nothing."""

"""Report operators: pure functions from cleaned DataFrames to report DataFrames."""

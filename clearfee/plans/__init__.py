"""Jobs: each function takes (spark, root) and returns the job's DataFrame."""

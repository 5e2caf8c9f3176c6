"""Load windows and the job dependency graph, computed as DataFrames."""

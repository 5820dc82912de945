"""Runnable jobs.  Each takes (spark, base_dir) -- the folder holding the
tables as ``<name>.parquet`` -- plus optional parameters, and returns the
result as a DataFrame."""

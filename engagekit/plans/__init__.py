"""Named jobs: each takes (spark, data_dir), reads the raw tables of that folder
and returns the job's result as a DataFrame."""

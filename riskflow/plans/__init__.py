"""Jobs over the fleet tables: each public job takes (spark, data_dir) and returns a DataFrame."""

"""Ready-made jobs over the banking tables; each takes (spark, data_dir) and returns a DataFrame."""

"""Named jobs over the workload tables; each takes ``(spark, data_dir)`` and returns a DataFrame."""

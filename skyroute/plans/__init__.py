"""Named jobs: each a function of ``(spark, input_dir)`` returning a DataFrame."""

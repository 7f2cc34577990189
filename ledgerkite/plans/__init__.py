"""Jobs over a folder of raw exports: each takes ``(spark, folder)`` and returns a DataFrame."""

"""Read and write Parquet tables on any file system accessible to Spark."""

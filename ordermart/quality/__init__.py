"""Pre-run source data quality checks, and audits of rows that staging dropped, duplicated or changed."""

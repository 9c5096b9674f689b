"""End-to-end jobs.  Each public job takes ``(spark, base_dir)``, where
``base_dir`` holds the landing tables, and returns a DataFrame."""

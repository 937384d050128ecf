"""End-to-end jobs. Each public function takes (spark, root), reads the tables
stored as ``<root>/<name>.parquet`` and returns the job's result DataFrame."""

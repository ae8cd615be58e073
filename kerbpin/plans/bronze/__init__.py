"""Jobs that ingest raw sources into bronze tables and run data quality checks."""

"""Table schemas, readers, ingest jobs, exports and write-backs."""

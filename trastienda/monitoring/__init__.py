"""Pipeline monitoring: run history and ingestion volumes."""

"""Audit, repair and delete jobs that maintain catalog integrity, since Parquet enforces no constraints."""

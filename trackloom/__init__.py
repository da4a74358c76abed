"""Ingest, validate, prune and analyse a music catalog and its listener ratings with PySpark."""

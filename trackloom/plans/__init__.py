"""Catalog transformations and jobs, organized by subject area.

In each package, the topic modules operate on a `Catalog` or a `CatalogStore`, `jobs` runs them on a
directory of tables, and `sql` holds the equivalent DuckDB queries that the tests compare against.
"""

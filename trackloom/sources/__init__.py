"""Readers and writers for catalog tables, feeds, published catalogs and intermediate tables."""

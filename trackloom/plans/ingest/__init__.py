"""Load feeds into the catalog, and inspect feeds before loading them.

Loads behave as if records were processed sequentially in `seq` order. Each record is validated
independently, so this reduces to deduplicating the whole batch: for each key not yet in the
catalog, the valid record with the lowest `seq` is accepted and the other valid records are
duplicates. Existing rows are never updated.
"""

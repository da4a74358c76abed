"""Incremental updates to a catalog and its live tables with Structured Streaming.

Unique constraints apply to the catalog's entire history, so no watermark could ever expire a key. The
published catalog therefore serves as the state of the streaming loads, and late data is never dropped.
"""

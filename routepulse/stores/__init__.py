"""Incrementally updated, crash-safe table stores.

Stores never overwrite or delete data written by an earlier run. Each change is committed
atomically as a new versioned folder of Parquet tables.
"""

"""Structured Streaming jobs.

Rows can arrive days late and must still be processed, so no job uses a watermark to drop late data. State is stored
in RocksDB as fixed-size aggregates per key, and each micro-batch writes only the keys that it updated.
"""

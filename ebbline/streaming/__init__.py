"""Incrementally update stored tables from streams.

Late rows must never be dropped, so watermarks cannot be used to evict state from Spark's state store.
Each stream keeps its state in partitioned tables instead, and each micro-batch reads and rewrites only
the affected partitions. Start a stream with ``ebbline.streaming.sink.start``.
"""

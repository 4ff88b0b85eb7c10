"""Structured Streaming jobs that update tables incrementally.

Blockchain feeds can deliver rows days late and every row must be processed, so no job drops data behind a watermark.
State bounded by the number of calendar days stays in Spark's state store. State that grows with data volume is kept in
partitioned tables, where each micro-batch reads and rewrites only the affected partitions.
"""

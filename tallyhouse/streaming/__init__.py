"""Streaming jobs that update tables incrementally as files arrive.

Sheets can arrive weeks late and must still be processed, so no stream uses a watermark. State that
grows with row count is stored in tables partitioned by day, and each micro-batch reads and rewrites
only the affected partitions. State that grows with the number of days or the warehouses is kept in
Spark's state store.
"""

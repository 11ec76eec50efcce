"""Streaming queries that incrementally update warehouse tables as files arrive.

Late data is always accepted, so a watermark could never evict state. State is therefore stored in
the date-partitioned tables rather than on the executors, and each micro-batch rewrites only the
affected partitions.
"""

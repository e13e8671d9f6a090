"""Incremental jobs over landed responses and the poll feed.

Each job takes a streaming DataFrame and a ``Store`` and returns the started query. No job sets a
watermark, because late-arriving deliveries must never be dropped. Each job reads and writes only
the partitions affected by a micro-batch.
"""

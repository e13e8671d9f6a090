"""Broadcast join hints based on actual row counts.

Above the threshold a join shuffles both sides, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.sources.scratch import checkpoint_with_metrics

# About 100 MB in memory, assuming a few numeric columns per row.
MAX_BROADCAST_KEYS = 2_000_000


def fits_broadcast(row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast threshold."""
    return row_count <= MAX_BROADCAST_KEYS


def broadcast_keys_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Broadcast ``keys`` if ``row_count``, an upper bound on its size, is within the threshold."""
    return F.broadcast(keys) if fits_broadcast(row_count) else keys


def count_and_broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Checkpoint ``keys`` to get the row count, then apply ``broadcast_keys_if_small``.

    Otherwise Spark would only know the size after also shuffling the large side of the join.
    """
    checkpointed, metrics = checkpoint_with_metrics(keys)
    return broadcast_keys_if_small(checkpointed, metrics["rows"])

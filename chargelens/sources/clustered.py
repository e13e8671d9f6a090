"""A clustered Parquet layout for the station table that uses data skipping in place of indexes.

The table is partitioned by status. Within each status, rows are range-partitioned and sorted by
operator and then by Z-order, so row-group statistics prune most data for operator or area filters,
and a large operator is still spread across many files. A Bloom filter handles pruning by city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.geo import z_order
from chargelens.sources.store import Transaction

_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.bloom.filter.enabled#city": "true",
    "parquet.bloom.filter.expected.ndv#city": "20000",
}


def write_clustered(transaction: Transaction, name: str, stations: DataFrame) -> int:
    """Overwrite a table with the stations, clustered so that ordinary filters can skip data."""
    sort_columns = ["is_operational", "operator", "_curve"]
    clustered = (
        stations.withColumn("_curve", z_order(F.col("latitude"), F.col("longitude")))
        .repartitionByRange(*sort_columns, "station_id")
        .sortWithinPartitions(*sort_columns)
        .drop("_curve")
    )
    return transaction.replace(
        name,
        clustered,
        partition_by=["is_operational"],
        parquet_options=_PARQUET_OPTIONS,
    )
